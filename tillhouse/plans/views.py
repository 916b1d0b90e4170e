"""Denormalised views of the store that resolve foreign keys to their values."""

from pyspark.sql import DataFrame

from tillhouse.schema import ORDER_JOIN_SEQUENCE, Table
from tillhouse.sources.store import Source

ORDER_DETAIL_COLUMNS = (
    "invoice",
    "branch",
    "city",
    "customertype",
    "gender",
    "productline",
    "unitprice",
    "quantity",
    "tax",
    "dt",
    "paymenttype",
    "rating",
)


def read_with_lookup_names(store: Source, table: Table) -> DataFrame:
    """Read a parent table joined to its lookup tables; unmatched ids get null names."""
    return _join_parents(store, store.read(table), table.parents)


def denormalize_orders(store: Source, orders_df: DataFrame) -> DataFrame:
    """Left-join orders to all their parent and lookup tables."""
    return _join_parents(store, orders_df, ORDER_JOIN_SEQUENCE)


def _join_parents(
    store: Source, df: DataFrame, parents: tuple[Table, ...]
) -> DataFrame:
    """Recursively join parents one at a time, as Spark knows table sizes but not join sizes."""
    for parent in parents:
        df = _join_parents(
            store, df.join(store.read(parent), parent.id, "left"), parent.parents
        )
    return df
