"""Storage protocols that jobs use to read and write tables."""

from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import Table


class Source(Protocol):
    """Read access to tables."""

    spark: SparkSession

    def exists(self, table: Table) -> bool:
        """Return whether the table has been loaded."""

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""


class Store(Source, Protocol):
    """Read and write access to tables. Each write is atomic."""

    def has_load(self, table: Table, load_id: str) -> bool:
        """Return whether the given load has been committed to the table."""

    def append(self, table: Table, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows, matching columns by name. No-op if ``load_id`` is already committed."""

    def upsert(self, table: Table, df: DataFrame, load_id: str | None = None) -> None:
        """Like ``append``, but replace rows with matching keys. Keys must be unique in ``df``."""

    def delete(
        self, table: Table, keys_df: DataFrame, load_id: str | None = None
    ) -> None:
        """Delete rows with the given keys. No-op if ``load_id`` is already committed."""

    def replace(self, table: Table, df: DataFrame, load_id: str | None = None) -> None:
        """Overwrite the table with ``df``. No-op if ``load_id`` is already committed."""


def create_views(source: Source, tables: Iterable[Table]) -> None:
    """Register a temporary view, such as ``nds_order``, for each given table that exists."""
    for table in filter(source.exists, tables):
        source.read(table).createOrReplaceTempView(table.flat_name)
