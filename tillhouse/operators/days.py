"""Date-based operators: date series, gap filling, scan pruning and batch splitting."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tillhouse.functions.times import DAY_SECONDS, start_of_day, time_bucket_index
from tillhouse.periods import Period

# Maximum number of range predicates pushed down to a file scan.
_MAX_SCAN_RANGES = 32


def date_series(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per ``date`` in the period."""
    return spark.range(0, 1, 1, 1).select(
        F.explode(_date_sequence(period)).alias("date")
    )


def fill_missing_days(
    daily_df: DataFrame,
    group_cols: Sequence[str],
    period: Period,
    measures: Sequence[str],
) -> DataFrame:
    """Return a row per group and ``date`` in the period, filling missing measures with zero.

    ``daily_df`` must have at most one row per group and day of the period, which bounds group size.
    """
    entries = F.collect_list(F.struct("date", F.struct(*measures)))
    return (
        daily_df.groupBy(*group_cols)
        .agg(F.map_from_entries(entries).alias("_by_date"))
        .withColumn("date", F.explode(_date_sequence(period)))
        .selectExpr(
            *group_cols,
            "date",
            *(
                f"coalesce(try_element_at(_by_date, date).{name}, 0) AS {name}"
                for name in measures
            ),
        )
    )


def filter_to_affected_days(
    existing_df: DataFrame, incoming_df: DataFrame, column: str
) -> DataFrame:
    """Filter ``existing_df`` to the days present in ``incoming_df``.

    ``column`` holds a timestamp or a day number. Range predicates on it are pushed down to the file
    scan, enabling data skipping on tables sorted by that column.
    """
    is_timestamp = isinstance(existing_df.schema[column].dataType, TimestampType)
    day_expr = time_bucket_index(column, DAY_SECONDS) if is_timestamp else F.col(column)
    days = distinct_days(incoming_df, day_expr)
    if not days:
        return existing_df.limit(0)
    format_bound = (
        (lambda day: f"timestamp_seconds({day * DAY_SECONDS})") if is_timestamp else str
    )
    bounds = (map(format_bound, day_range) for day_range in day_ranges(days))
    predicates = (f"{column} >= {start} AND {column} < {end}" for start, end in bounds)
    pruned_df = existing_df.filter(" OR ".join(predicates)).withColumn("_day", day_expr)
    return pruned_df.filter(f"_day IN ({', '.join(map(str, days))})").drop("_day")


def distinct_days(df: DataFrame, day_expr: Column) -> list[int]:
    """Collect the sorted distinct day numbers. The date range, not row count, bounds the result."""
    return sorted(
        df.select(day_expr).distinct().toArrow().column(0).drop_null().to_pylist()
    )


def day_ranges(days: Sequence[int]) -> list[tuple[int, int]]:
    """Cover the sorted days with a bounded number of [start, end) ranges, skipping the widest gaps."""
    gaps = np.diff(days)
    split_indices = sorted(
        i for i in np.argsort(-gaps)[: _MAX_SCAN_RANGES - 1] if gaps[i] > 1
    )
    first_days = [*days[:1], *(days[i + 1] for i in split_indices)]
    last_days = [*(days[i] for i in split_indices), *days[-1:]]
    return [(first, last + 1) for first, last in zip(first_days, last_days)]


def split_at_days(
    df: DataFrame, timestamp_col: str, days: Sequence[date]
) -> list[DataFrame]:
    """Split all rows into consecutive, disjoint batches at the start of each given day."""
    batches = []
    for day in sorted(days):
        is_before_cutoff = F.col(timestamp_col) < start_of_day(day)
        batches.append(df.filter(is_before_cutoff))
        df = df.filter(~is_before_cutoff | F.isnull(timestamp_col))
    return [*batches, df]


def _date_sequence(period: Period) -> Column:
    return F.expr(f"sequence(DATE '{period.first}', DATE '{period.last}')")
