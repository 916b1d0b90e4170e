"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, is read column by column, and tells the optimiser its true
size, so Spark broadcasts it only if it is in fact small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.errors import ConfigurationError
from tillhouse.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope_folder", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return (
        f"{_get_shared_folder(spark).rstrip('/')}/tillhouse/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the context and delete it on exit."""
    scope_dir = new_scratch_path(spark, "scratch")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, path = filesystem.resolve_path(spark, scope_dir)
        file_system.delete(path, True)


@dataclass(frozen=True)
class ScratchTable:
    """A temporary Parquet table with one file per task and, if partitioned, per partition value.

    Files are deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    part_column: str | None

    @classmethod
    def write(
        cls, rows: DataFrame, partition_column: str | None = None
    ) -> ScratchTable:
        spark = rows.sparkSession
        scope_dir = _scope_folder.get()
        table_dir = (
            f"{scope_dir}/{uuid.uuid4().hex}"
            if scope_dir
            else new_scratch_path(spark, "scratch")
        )
        rows.write.option("maxRecordsPerFile", 0).parquet(
            table_dir, partitionBy=partition_column
        )
        if scope_dir is None:
            file_system, path = filesystem.resolve_path(spark, table_dir)
            file_system.deleteOnExit(path)
        return cls(spark, table_dir, rows.schema, partition_column)

    def read(self, partition_value: str | None = None) -> DataFrame:
        """Read the whole table, or one existing partition by path for accurate size statistics."""
        if partition_value is None:
            return self.spark.read.schema(self.schema).parquet(self.folder)
        fields = [field for field in self.schema if field.name != self.part_column]
        reader = self.spark.read.schema(StructType(fields))
        return reader.parquet(f"{self.folder}/{self.part_column}={partition_value}")

    def parts(self) -> list[str]:
        prefix = f"{self.part_column}="
        names = filesystem.list_names(self.spark, self.folder)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def empty_part(self) -> DataFrame:
        columns = [name for name in self.schema.names if name != self.part_column]
        return self.read().select(*columns).limit(0)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a ``ScratchTable`` and read it back to avoid recomputation."""
    return ScratchTable.write(rows).read()


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on context exit. Intended for large tables."""
    table = ScratchTable.write(rows)
    try:
        yield table.read()
    finally:
        file_system, path = filesystem.resolve_path(table.spark, table.folder)
        file_system.delete(path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files eagerly after each action within the context."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def get_writer_task_id() -> Column:
    """Return a column with the ID of the task that wrote each ``ScratchTable`` row."""
    return F.expr(
        "int(substring_index(substring_index(_metadata.file_name, '-', 2), '-', -1))"
    )


def _get_shared_folder(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not is_local_mode(spark):
        raise ConfigurationError(
            f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return spark.sparkContext.getCheckpointDir()
