"""Incremental sessionisation of each branch's orders, with support for out-of-order data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import DAY_SECONDS, date_key, time_bucket_index, utc_day
from tillhouse.operators.days import day_ranges, distinct_days
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_alike
from tillhouse.operators.merge import define_merge_table
from tillhouse.schema import COUNT, ID, ORDER
from tillhouse.sources.scratch import temporary_table
from tillhouse.sources.store import Source, Store
from tillhouse.streaming.runner import StreamJob

# A session that a late order merges into an earlier one remains as a tombstone with zero orders.
TRADING_SESSIONS = define_merge_table(
    "mart.trading_sessions",
    {
        "branch_id": ID,
        "first_dt": "timestamp",
        "last_dt": "timestamp",
        "order_count": COUNT,
        "units": COUNT,
    },
    key=("branch_id", "first_dt"),
)

# Maximum gap between consecutive orders in the same session.
SESSION_GAP_SECONDS = 30 * 60


def build_sessionization_job() -> StreamJob:
    """Build a job that updates ``TRADING_SESSIONS`` from incoming orders, with no quality filter."""

    def prepare(orders: DataFrame) -> DataFrame:
        return orders.select("branch_id", "dt", "quantity")

    return StreamJob(
        "sessions", ORDER, prepare, update_sessions, updates=TRADING_SESSIONS
    )


def current_sessions(store: Source) -> DataFrame:
    return store.read(TRADING_SESSIONS).filter("order_count > 0").drop("date_key")


def update_sessions(store: Store, orders: DataFrame, load: str) -> None:
    """Extend, merge or create sessions from a batch of orders, writing only those that change.

    Orders in a time bucket as wide as the session gap always share a session, so they are
    pre-aggregated per bucket. This bounds each branch's window partition by its time span rather
    than its order count.
    """
    buckets = (
        orders.groupBy(
            "branch_id", time_bucket_index("dt", SESSION_GAP_SECONDS).alias("slot")
        )
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.count("*").alias("order_count"),
            F.sum("quantity").alias("units"),
        )
        .drop("slot")
        .withColumn("is_new", F.lit(True))
    )
    if not store.exists(TRADING_SESSIONS):
        store.append(TRADING_SESSIONS, _merge_sessions(buckets), load)
        return
    with temporary_table(buckets) as new_buckets:
        stored_sessions = _find_adjacent_sessions(store, new_buckets).withColumn(
            "is_new", F.lit(False)
        )
        store.upsert(
            TRADING_SESSIONS,
            _merge_sessions(union_all([new_buckets, stored_sessions])),
            load,
        )


def _find_adjacent_sessions(store: Source, buckets: DataFrame) -> DataFrame:
    """Return stored sessions within the gap of a same-branch bucket; no others are shuffled."""
    range_predicates = (
        f"last_dt >= timestamp_seconds({start_day * DAY_SECONDS - SESSION_GAP_SECONDS})"
        f" AND first_dt < timestamp_seconds({end_day * DAY_SECONDS + SESSION_GAP_SECONDS})"
        for start_day, end_day in day_ranges(
            distinct_days(buckets, time_bucket_index("first_dt", DAY_SECONDS))
        )
    )
    candidate_sessions = current_sessions(store).filter(
        " OR ".join(range_predicates) or "false"
    )
    gap = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"
    padded_ranges = buckets.selectExpr(
        "branch_id", f"first_dt - {gap} AS since", f"last_dt + {gap} AS until"
    )
    overlap_condition = "last_dt >= since AND first_dt <= until"
    return join_alike(
        candidate_sessions, padded_ranges, ["branch_id"], "left_semi", overlap_condition
    )


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge intervals and return the changed sessions, plus tombstones for superseded ones."""
    branch_window = Window.partitionBy("branch_id").orderBy("first_dt", "is_new")
    preceding_window = branch_window.rowsBetween(Window.unboundedPreceding, -1)
    gap_micros = F.unix_micros("first_dt") - F.unix_micros(
        F.max("last_dt").over(preceding_window)
    )
    session_window = Window.partitionBy("branch_id", "session")
    is_session_start = F.col("opens")
    return (
        intervals.withColumn(
            "opens", F.coalesce(gap_micros > SESSION_GAP_SECONDS * 10**6, F.lit(True))
        )
        .withColumn("session", F.count_if("opens").over(branch_window))
        .withColumns(
            {
                "changed": F.bool_or("is_new").over(session_window),
                "last_dt": F.max("last_dt").over(session_window),
                "order_count": F.when(
                    is_session_start, F.sum("order_count").over(session_window)
                ).otherwise(0),
                "units": F.when(
                    is_session_start, F.sum("units").over(session_window)
                ).otherwise(0),
            }
        )
        .filter("changed AND (opens OR NOT is_new)")
        .withColumn("date_key", date_key(utc_day("first_dt")))
    )
