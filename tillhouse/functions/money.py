"""SQL expressions for exact sale amounts over the ``unitprice``, ``quantity`` and ``tax`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import AMOUNT_SUM

# These use decimals with enough precision for any price and quantity, so they never overflow.
NET = "(unitprice * quantity)"
GROSS = f"({NET} + tax)"
STANDARD_TAX = f"({NET} * 0.05)"

# Exclusive upper bounds on the magnitude of a stored price and a stored amount.
PRICE_LIMIT = 10**18
AMOUNT_LIMIT = 10**16


def money_sum(amount_expr: str) -> Column:
    """Return the exact sum of a SQL amount expression, or 0 if there are no non-null values."""
    return F.expr(f"coalesce(sum(CAST({amount_expr} AS {AMOUNT_SUM})), 0)")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0.

    Both are cast to double first, as dividing high-precision decimals keeps only six decimal places.
    """
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
