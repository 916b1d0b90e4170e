"""Column expressions for numeric arrays."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_array(numbers: Iterable, sql_type: str) -> Column:
    """Build a non-empty constant array from a single string literal, not one literal per number."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(f"array<{sql_type}>")


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two arrays of doubles."""
    squared_diffs = F.zip_with(left, right, lambda a, b: F.pow(a - b, 2))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
