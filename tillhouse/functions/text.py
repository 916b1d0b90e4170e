"""Column expressions for validating and parsing raw till text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
_DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_strict_number(column: str, sql_type: str) -> Column:
    """Parse a plain numeric string as ``sql_type``, rounding half away from zero; null if invalid.

    A bare cast would also accept padding, and would truncate fractions for integer types.
    """
    pattern = _DECIMAL_NUMBER if sql_type.startswith("decimal") else _WHOLE_NUMBER
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{pattern}' THEN try_cast({column} AS {sql_type}) END"
    )


def is_blank(column: str) -> Column:
    """Return whether the string is empty or contains only spaces."""
    return F.expr(f"trim({column}) = ''")


def count_csv_fields(line: str) -> Column:
    """Count the fields in a CSV line, ignoring commas inside double quotes."""
    unquoted = F.regexp_replace(line, '"[^"]*"?', "")
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all of the columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def null_column_names(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the columns that are null."""
    name_exprs = ", ".join(f"IF({name} IS NULL, '{name}', NULL)" for name in columns)
    return F.expr(f"concat_ws(',', {name_exprs})")
