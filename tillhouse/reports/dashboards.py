"""Build and refresh the sales dashboard table from the persisted star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum, ratio
from tillhouse.functions.times import classify_day, iso_weekday, utc_day, utc_hour
from tillhouse.periods import HOLIDAYS
from tillhouse.plans.star import fact_details
from tillhouse.reports.measures import revenue, sale_count
from tillhouse.schema import AMOUNT_SUM, COUNT, TEXT, Table
from tillhouse.sources.store import Source, Store

DASHBOARD_PANELS = Table(
    "mart.dashboard_panels",
    {
        "month": "int",
        "panel": TEXT,
        "label": TEXT,
        "sale_count": COUNT,
        "units": COUNT,
        "revenue": AMOUNT_SUM,
        "revenue_share": "double",
        "mean_total": "double",
        "mean_rating": "double",
    },
    key=("month", "panel", "label"),
    sort_by=("month",),
)

UNKNOWN_LABEL = "(unknown)"

# Facts are aggregated over two grouping sets, time and market. Each panel rolls up one of them.
_TIME_ATTRIBUTES = ("date", "hour")
_MARKET_ATTRIBUTES = (
    "city",
    "branch",
    "productline",
    "paymenttype",
    "customertype",
    "gender",
)


def refresh_panels(
    star: Source, marts: Store, months: Sequence[int] | None = None
) -> None:
    """Recompute all panels, or only those for ``months`` (yyyyMM) without reading other facts."""
    facts_df = fact_details(star)
    if months is None:
        marts.replace(DASHBOARD_PANELS, build_panels(facts_df))
        return
    unchanged_df = marts.read(DASHBOARD_PANELS).filter(
        ~F.col("month").isin(list(months))
    )
    refreshed_df = build_panels(facts_df.filter(F.col("month_key").isin(list(months))))
    marts.replace(DASHBOARD_PANELS, unchanged_df.unionByName(refreshed_df))


def build_panels(facts_df: DataFrame, holidays: Sequence[int] = HOLIDAYS) -> DataFrame:
    """Calculate monthly metrics, overall and by each time and market attribute, in one pass."""
    aggregated_df = (
        facts_df.withColumns(
            {"month": F.col("month_key"), "date": utc_day(), "hour": utc_hour()}
        )
        .groupingSets(
            [("month", *_TIME_ATTRIBUTES), ("month", *_MARKET_ATTRIBUTES)],
            "month",
            *_TIME_ATTRIBUTES,
            *_MARKET_ATTRIBUTES,
        )
        .agg(
            sale_count(),
            F.sum("quantity").alias("units"),
            revenue(),
            F.sum("rating").alias("points"),
        )
    )
    time_labels = {
        "overview": F.lit("all"),
        "day": F.col("date").cast("string"),
        "weekday": iso_weekday("date").cast("string"),
        "day_kind": classify_day("date", holidays),
        "hour": F.format_string("%02d", "hour"),
    }
    market_labels = {
        name: F.coalesce(name, F.lit(UNKNOWN_LABEL)) for name in _MARKET_ATTRIBUTES
    }
    time_label_map, market_label_map = (
        F.map_from_arrays(F.lit(list(labels)), F.array(*labels.values()))
        for labels in (time_labels, market_labels)
    )
    exploded_labels = F.explode(
        F.when(F.isnotnull("date"), time_label_map).otherwise(market_label_map)
    )
    panel_revenue = F.sum("revenue").over(Window.partitionBy("month", "panel"))
    metrics_df = (
        aggregated_df.select("*", exploded_labels.alias("panel", "label"))
        .groupBy(*DASHBOARD_PANELS.key)
        .agg(
            *(F.sum(name).alias(name) for name in ("sale_count", "units", "points")),
            money_sum("revenue").alias("revenue"),
        )
        .select(
            "*",
            ratio("revenue", panel_revenue).alias("revenue_share"),
            ratio("revenue", "sale_count").alias("mean_total"),
            ratio("points", "sale_count").alias("mean_rating"),
        )
    )
    return DASHBOARD_PANELS.conform(metrics_df)
