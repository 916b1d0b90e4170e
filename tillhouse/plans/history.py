"""History tables: restated daily totals and the SCD Type 2 branch dimension."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.functions.times import date_key, start_of_day, month_key, utc_day
from tillhouse.operators.frames import stack_rows, union_all
from tillhouse.operators.merge import merge_batch, define_merge_table
from tillhouse.plans.intake import filter_loadable_rows
from tillhouse.schema import AMOUNT_SUM, COUNT, TEXT, Table
from tillhouse.sources.store import Store

DAILY_TOTALS = define_merge_table(
    "mart.daily_totals",
    {
        "branch": TEXT,
        "row_count": COUNT,
        "units": COUNT,
        "tax": AMOUNT_SUM,
        "first_batch": "int",
        "last_batch": "int",
    },
    key=["branch"],
)

BRANCH_VERSIONS = Table(
    "dds.dim_branch_version",
    {
        "branch": TEXT,
        "version": "int",
        "city": TEXT,
        "valid_from": "date",
        "valid_to": "date",
        "row_count": COUNT,
    },
    key=("branch", "version"),
)


def restate_daily_totals(store: Store, raw_df: DataFrame, batch_id: int) -> None:
    """Merge a batch of till rows into the daily totals by sale date.

    Only the affected days and branches are written. The merge is idempotent per ``batch_id``.
    """
    increments_df = filter_loadable_rows(raw_df).select(
        date_key(utc_day()).alias("date_key"),
        "branch",
        F.lit(1).alias("row_count"),
        F.col("quantity").alias("units"),
        "tax",
        F.lit(batch_id).alias("first_batch"),
        F.lit(batch_id).alias("last_batch"),
    )
    merge_batch(
        store,
        DAILY_TOTALS,
        increments_df,
        _aggregate_daily_totals,
        load=f"batch-{batch_id}",
    )


def build_branch_versions(raw_df: DataFrame, run_date: date) -> DataFrame:
    """Build SCD Type 2 versions of each branch's city; ``valid_to`` is null for the current one.

    Each day uses the branch's most frequent city, so a few bad rows do not create a new version.
    The windows process one row per branch and day, regardless of sales volume.
    """
    daily_df = (
        _filter_past_sales(raw_df, run_date)
        .groupBy("branch", "date", "city")
        .agg(F.count("*").alias("votes"))
        .groupBy("branch", "date")
        .agg(
            F.expr("min(struct(-votes, city)).city AS city"),
            F.sum("votes").alias("row_count"),
        )
    )
    date_window = Window.partitionBy("branch").orderBy("date")
    city_changed = ~F.lag("city").over(date_window).eqNullSafe(F.col("city"))
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("branch").orderBy("version")
    )
    versions_df = (
        daily_df.withColumn("moved", city_changed)
        .withColumn("version", F.count_if("moved").over(date_window))
        .groupBy("branch", "version", "city")
        .agg(F.min("date").alias("valid_from"), F.sum("row_count").alias("row_count"))
        .withColumn("valid_to", next_valid_from)
    )
    return BRANCH_VERSIONS.conform(versions_df)


def sales_by_city(
    raw_df: DataFrame, versions_df: DataFrame, run_date: date
) -> DataFrame:
    """Sum units per city and month, by both the branch's city at sale time and its current city.

    The difference is what an unversioned dimension would attribute to the wrong city. To avoid a
    range join, daily totals are unioned with the versions and the city is forward-filled by date.
    """
    daily_df = (
        _filter_past_sales(raw_df, run_date).groupBy("branch", "date").sum("quantity")
    )
    timeline_df = union_all(
        [
            daily_df.toDF("branch", "date", "units"),
            versions_df.selectExpr("branch", "valid_from AS date", "city"),
        ]
    )
    as_of_window = Window.partitionBy("branch").orderBy("date")
    full_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_city = F.last("city", ignorenulls=True)
    city_sales_df = timeline_df.select(
        last_city.over(as_of_window).alias("city_then"),
        last_city.over(full_window).alias("city_now"),
        month_key("date").alias("month"),
        "units",
    ).filter("units IS NOT NULL")
    attributions = [
        ("city_then", "month", "units", "0L"),
        ("city_now", "month", "0L", "units"),
    ]
    return (
        stack_rows(
            city_sales_df, ["city", "month", "units_then", "units_now"], attributions
        )
        .groupBy("city", "month")
        .agg(*(F.sum(name).alias(name) for name in ("units_then", "units_now")))
    )


def _filter_past_sales(raw_df: DataFrame, run_date: date) -> DataFrame:
    past_sales_df = filter_loadable_rows(raw_df).filter(
        F.col("dt") <= start_of_day(run_date)
    )
    return past_sales_df.withColumn("date", utc_day())


def _aggregate_daily_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*DAILY_TOTALS.key).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("units").alias("units"),
        money_sum("tax").alias("tax"),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    )
