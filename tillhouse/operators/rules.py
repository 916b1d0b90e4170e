"""Named data quality rules and filters for valid and invalid rows."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, Column]
"""Conditions a row must satisfy, keyed by failure reason. A null result counts as a failure."""


def passes_all_rules(rules: Rules) -> Column:
    """Return a non-null boolean column indicating whether the row passes every rule."""
    return F.coalesce(reduce(and_, rules.values(), F.lit(True)), F.lit(False))


def failure_reasons(rules: Rules) -> Column:
    """Return the comma-separated names of the rules that the row fails, in rule order."""
    failed_rules = (
        F.when(condition, None).otherwise(name) for name, condition in rules.items()
    )
    return F.concat_ws(",", *failed_rules)


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return rows that pass every rule. Each rule is pushed down as far as its columns allow."""
    return df.filter(reduce(and_, rules.values()))


def filter_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return exactly the rows that ``filter_valid_rows`` excludes, with a ``reasons`` column."""
    return df.filter(~passes_all_rules(rules)).withColumn(
        "reasons", failure_reasons(rules)
    )
