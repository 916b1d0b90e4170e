"""Queries that run the streaming jobs over all available files in a data directory.

The input directory is never modified. Each query writes to a new store in the session's shared
directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import date_key, utc_day
from tillhouse.operators.frames import union_all
from tillhouse.periods import CLOSING_DATE
from tillhouse.plans.dimensions import load_dimensions
from tillhouse.plans.views import ORDER_DETAIL_COLUMNS, denormalize_orders
from tillhouse.schema import FACT_ORDER, RETAINED_COLUMNS, ORDER, REJECTED_ORDER
from tillhouse.sources.folders import DataFolder, FolderStore
from tillhouse.sources.till_files import extract_restored_file_id
from tillhouse.streaming import loads, runner, sessions, totals


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean and quarantined row counts and the clean units for each till file."""
    store = _run_stream_to_store(spark, data_dir, loads.ingest_files())
    clean_by_file, quarantined_by_file = (
        store.read(table).groupBy("source_file")
        for table in (loads.CLEAN_ARRIVALS, loads.INCOMPLETE_ARRIVALS)
    )
    counts = [
        clean_by_file.agg(
            F.count("*").alias("clean_rows"), F.sum("quantity").alias("units")
        ),
        quarantined_by_file.agg(F.count("*").alias("quarantined_rows")),
    ]
    measures = ("clean_rows", "quarantined_rows", "units")
    return (
        union_all(counts)
        .groupBy(extract_restored_file_id("source_file").alias("file_id"))
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in measures))
    )


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated till rows, regardless of how often or how late they are redelivered."""
    store = _run_stream_to_store(spark, data_dir, loads.drop_repeats())
    return store.read(loads.DEDUPLICATED_ARRIVALS).select(*RETAINED_COLUMNS)


def stream_normalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream rows into a normalised store and return its denormalised orders with their keys."""
    store = _run_stream_to_store(spark, data_dir, loads.build_normalization_job())
    orders = denormalize_orders(store, store.read(ORDER))
    return orders.select(ORDER.id, *ORDER.references, *ORDER_DETAIL_COLUMNS)


def stream_fact_load(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return whether each order was loaded as a fact or rejected, with amounts for the facts."""
    data = DataFolder(spark, data_dir)
    star = FolderStore.new(spark, "star")
    load_dimensions(data, star)
    _process_available_data(data, loads.build_fact_load_job(run_date), star)
    facts = star.read(FACT_ORDER).selectExpr(
        "order_id", "'fact' AS target", "date_key", "salesprice", "total"
    )
    rejects = star.read(REJECTED_ORDER).select(
        "order_id",
        F.lit("rejected").alias("target"),
        date_key(utc_day()).alias("date_key"),
    )
    return union_all([facts, rejects])


def stream_upsert_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each sale and its delivery count."""
    store = _run_stream_to_store(spark, data_dir, totals.build_sales_upsert_job())
    return store.read(totals.LATEST_SALES).drop("date_key")


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly revenue per branch, with late or future-dated rows counted separately."""
    store = _run_stream_to_store(spark, data_dir, totals.build_hourly_revenue_job())
    return store.read(totals.HOURLY_REVENUE).drop("date_key")


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete rows per branch and 24-hour sliding window; ``alert`` flags failing tills."""
    store = _run_stream_to_store(spark, data_dir, totals.build_quality_alerts_job())
    return store.read(totals.QUALITY_ALERTS).drop("date_key")


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's trading sessions, split on inactivity gaps of more than 30 minutes."""
    return sessions.current_sessions(
        _run_stream_to_store(spark, data_dir, sessions.build_sessionization_job())
    )


def _run_stream_to_store(
    spark: SparkSession, data_dir: str, job: runner.StreamJob
) -> FolderStore:
    store = FolderStore.new(spark, "stream")
    _process_available_data(DataFolder(spark, data_dir), job, store)
    return store


def _process_available_data(
    data: DataFolder, job: runner.StreamJob, store: FolderStore
) -> None:
    input_path = (
        data.parquet_files(job.source) if job.source else data.till_files(by_file=True)
    )
    runner.start(job, input_path, store).awaitTermination()
