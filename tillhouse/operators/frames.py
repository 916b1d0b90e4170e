"""Helpers for creating, combining and reshaping DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_rows(
    spark: SparkSession, schema: Mapping[str, str], rows: Sequence[tuple]
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan to avoid starting a Python worker."""
    rows_json = json.dumps(
        [dict(zip(schema, row, strict=True)) for row in rows], default=str
    )
    fields = ", ".join(f"`{name}`: {sql_type}" for name, sql_type in schema.items())
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<{fields}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


def stack_rows(
    df: DataFrame, columns: Sequence[str], row_exprs: Sequence[tuple]
) -> DataFrame:
    """Unpivot each input row into one row per tuple in ``row_exprs``.

    Each tuple holds one SQL expression per output column. If the expressions are aggregates, they
    are computed in a single pass and the result has one row per tuple.
    """
    stack_args = ", ".join(str(expr) for exprs in row_exprs for expr in exprs)
    return df.selectExpr(
        f"stack({len(row_exprs)}, {stack_args}) AS ({', '.join(columns)})"
    )
