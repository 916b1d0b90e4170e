"""Streaming jobs that upsert aggregates into keyed tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import AMOUNT_LIMIT, GROSS, money_sum
from tillhouse.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    date_key,
    time_bucket_start,
    utc_day,
)
from tillhouse.operators.merge import merge_batch, define_merge_table
from tillhouse.plans.deliveries import SALE_KEY, VERSION_ORDER
from tillhouse.plans.intake import is_complete, filter_loadable_rows
from tillhouse.schema import AMOUNT, AMOUNT_SUM, COUNT, TEXT, TILL_ROWS
from tillhouse.sources.store import Store
from tillhouse.streaming.runner import StreamJob

LATEST_SALES = define_merge_table(
    "mart.latest_sales",
    {
        "invoice": TEXT,
        "dt": "timestamp",
        "quantity": "int",
        "tax": AMOUNT,
        "received_at": "timestamp",
        "deliveries": COUNT,
    },
    key=SALE_KEY,
)
HOURLY_REVENUE = define_merge_table(
    "mart.hourly_revenue",
    {
        "branch": TEXT,
        "hour_start": "timestamp",
        "on_time_rows": COUNT,
        "stray_rows": COUNT,
        "revenue": AMOUNT_SUM,
    },
    key=("branch", "hour_start"),
)
QUALITY_ALERTS = define_merge_table(
    "mart.quality_alerts",
    {
        "branch": TEXT,
        "period_start": "timestamp",
        "row_count": COUNT,
        "incomplete_rows": COUNT,
        "alert": "boolean",
    },
    key=("branch", "period_start"),
)

# A till is flagged as failing when its incomplete rows reach both this count and this percentage.
ALERT_ROWS, ALERT_PERCENT = 3, 20
SLIDE_SECONDS = 6 * HOUR_SECONDS


def build_sales_upsert_job() -> StreamJob:
    """Build a job that upserts the latest version of each sale.

    An older version that is processed later only increments the delivery count.
    """

    def prepare(stream_df: DataFrame) -> DataFrame:
        return filter_loadable_rows(stream_df).select(
            _to_utc_date_key("dt"),
            *SALE_KEY,
            *VERSION_ORDER,
            F.lit(1).alias("deliveries"),
        )

    def aggregate(versions: DataFrame) -> DataFrame:
        return (
            versions.groupBy(*LATEST_SALES.key)
            .agg(F.max(F.struct(*VERSION_ORDER)).alias("latest"), *_sums("deliveries"))
            .select(*LATEST_SALES.key, "latest.*", "deliveries")
        )

    def write(store: Store, versions: DataFrame, load: str) -> None:
        merge_batch(store, LATEST_SALES, versions, aggregate, load)

    return StreamJob("latest-sales", TILL_ROWS, prepare, write, updates=LATEST_SALES)


def build_hourly_revenue_job() -> StreamJob:
    """Build a job that aggregates valid sales by branch and hour.

    A row received before its sale time or more than a day after it is counted in ``stray_rows`` and
    excluded from revenue. This depends only on the row itself, not on what else has arrived.
    """

    def prepare(stream_df: DataFrame) -> DataFrame:
        is_on_time = f"unix_micros(received_at) - unix_micros(dt) BETWEEN 0 AND {DAY_SECONDS * 10**6}"
        return (
            filter_loadable_rows(stream_df)
            .filter(f"unitprice > 0 AND quantity > 0 AND {GROSS} < {AMOUNT_LIMIT}")
            .withColumn("on_time", F.expr(is_on_time))
            .select(
                _to_utc_date_key("dt"),
                "branch",
                time_bucket_start("dt", HOUR_SECONDS).alias("hour_start"),
                F.expr("int(on_time) AS on_time_rows"),
                F.expr("int(NOT on_time) AS stray_rows"),
                F.expr(f"IF(on_time, {GROSS}, NULL) AS revenue"),
            )
        )

    def aggregate(hourly_sales: DataFrame) -> DataFrame:
        return hourly_sales.groupBy(*HOURLY_REVENUE.key).agg(
            *_sums("on_time_rows", "stray_rows"), money_sum("revenue").alias("revenue")
        )

    def write(store: Store, sales: DataFrame, load: str) -> None:
        merge_batch(store, HOURLY_REVENUE, sales, aggregate, load)

    return StreamJob(
        "hourly-revenue", TILL_ROWS, prepare, write, updates=HOURLY_REVENUE
    )


def build_quality_alerts_job() -> StreamJob:
    """Build a job that counts incomplete rows per branch over sliding windows of arrival time.

    Windows span 24 hours and slide by six. Rows are pre-aggregated per slide interval, so only the
    counts are exploded into their four overlapping windows.
    """

    def prepare(stream_df: DataFrame) -> DataFrame:
        slide_start = time_bucket_start("received_at", SLIDE_SECONDS).alias("slide")
        return stream_df.select(
            "branch", slide_start, (~is_complete()).alias("incomplete")
        )

    def aggregate(window_counts: DataFrame) -> DataFrame:
        meets_count_threshold = f"incomplete_rows >= {ALERT_ROWS}"
        meets_percent_threshold = (
            f"100 * incomplete_rows >= {ALERT_PERCENT} * row_count"
        )
        return (
            window_counts.groupBy(*QUALITY_ALERTS.key)
            .agg(*_sums("row_count", "incomplete_rows"))
            .withColumn(
                "alert",
                F.expr(f"{meets_count_threshold} AND {meets_percent_threshold}"),
            )
        )

    def write(store: Store, batch_df: DataFrame, load: str) -> None:
        window_counts = (
            batch_df.groupBy("branch", "slide")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if("incomplete").alias("incomplete_rows"),
            )
            .withColumn(
                "age", F.explode(F.lit(list(range(0, DAY_SECONDS, SLIDE_SECONDS))))
            )
            .withColumn(
                "period_start", F.expr("timestamp_seconds(unix_seconds(slide) - age)")
            )
            .select("*", _to_utc_date_key("period_start"))
        )
        merge_batch(store, QUALITY_ALERTS, window_counts, aggregate, load)

    return StreamJob(
        "quality-alerts", TILL_ROWS, prepare, write, updates=QUALITY_ALERTS
    )


def _to_utc_date_key(timestamp_column: str) -> Column:
    return date_key(utc_day(timestamp_column)).alias("date_key")


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]
