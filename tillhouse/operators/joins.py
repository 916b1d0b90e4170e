"""Null-safe equi-joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize


def join_alike(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: str | None = None,
) -> DataFrame:
    """Null-safe join on ``keys`` and the optional SQL condition ``also``, keeping the left keys.

    Also use this join before or after an aggregation on a skewed key. Spark only optimizes a skewed
    join if no other operator reuses its shuffles. A regular join shares them with an adjacent
    ``groupBy`` on the same key; a null-safe join partitions on different expressions, so it cannot.
    """
    right_key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [f"`{key}` <=> `{alias}`" for key, alias in right_key_aliases.items()]
    if also:
        conditions.append(f"({also})")
    joined_df = left.join(
        right.withColumnsRenamed(right_key_aliases),
        F.expr(" AND ".join(conditions)),
        how,
    )
    return joined_df.drop(*right_key_aliases.values())


def subtract_rows(df: DataFrame, exclude_df: DataFrame) -> DataFrame:
    """Remove rows that match ``exclude_df`` on all of its columns, preserving other duplicates.

    The intersection is computed on the distinct values of both sides to avoid skew. It is usually
    small enough for Spark to broadcast, in which case the full rows are never shuffled.
    """
    keys = exclude_df.columns
    tagged_df = df.selectExpr(*keys, "1 AS side").union(
        exclude_df.selectExpr(*keys, "2 AS side")
    )
    on_both = F.expr("min(side) < max(side) AS on_both")
    common_keys_df = materialize(
        tagged_df.groupBy(*keys).agg(on_both).filter("on_both").select(*keys)
    )
    return join_alike(df, common_keys_df, keys, "left_anti")
