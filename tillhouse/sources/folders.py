"""File-based tables: a read-only source and an append-only, merge-on-read store."""

from __future__ import annotations

import re
from dataclasses import replace
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import InputError
from tillhouse.operators.days import filter_to_affected_days
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_alike
from tillhouse.operators.ranking import first_per_group
from tillhouse.schema import TILL_LINES, Table
from tillhouse.sources import filesystem
from tillhouse.sources.scratch import ScratchTable, new_scratch_path
from tillhouse.sources.store import Source
from tillhouse.sources.till_files import restore_till_files

# CSV tables preserve whitespace and newlines, and distinguish "" from null (an empty field).
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": "\0",
    },
}

_LOAD_NAME_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
_WRITE_MODES = "append|upsert|delete|replace|days|gather"
_PART_NAME_PATTERN = re.compile(
    rf"part=(\d+)-({_WRITE_MODES})(?:-({_LOAD_NAME_PATTERN.pattern}))?"
)


class DataFolder:
    """A read-only directory of tables.

    Each table is a Parquet file or directory, such as ``nds_order.parquet``. The root of a
    ``FolderStore`` is also accepted, so queries can run against job output.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._loaded = FolderStore(spark, root)

    def exists(self, table: Table) -> bool:
        return filesystem.exists(
            self.spark, self._location(table)
        ) or self._loaded.exists(table)

    def read(self, table: Table) -> DataFrame:
        if filesystem.exists(self.spark, self._location(table)):
            return self.spark.read.schema(table.schema).parquet(self._location(table))
        if self._loaded.exists(table):
            return self._loaded.read(table)
        raise InputError(f"{self.root} has no table {table.flat_name}")

    def parquet_files(self, table: Table) -> str:
        """Return a Parquet path containing only this table's rows, usable as a streaming source."""
        if filesystem.exists(self.spark, self._location(table)):
            # The streaming file source only accepts a single file if the path is a glob pattern.
            return f"{self.root}/{table.flat_name}.{{parquet}}"
        return ScratchTable.write(self.read(table)).folder

    def till_files(self, by_file: bool = False) -> str:
        """Restore the archived till lines as CSV files and return the output directory."""
        output_dir = new_scratch_path(self.spark, "till-files")
        restore_till_files(self.read(TILL_LINES), output_dir, by_file)
        return output_dir

    def _location(self, table: Table) -> str:
        return f"{self.root}/{table.flat_name}.parquet"


class _Part(NamedTuple):
    number: int
    mode: str
    load: str | None
    folder: str


class FolderStore:
    """Store tables under ``root/layer/table``, adding a numbered directory (a part) per write.

    A part is committed once Spark writes its ``_SUCCESS`` marker. Files are never overwritten or
    deleted, so a failed write leaves the table unchanged and concurrent readers are unaffected.
    Each table supports one writer at a time. Upserts write only their rows and deletes only their
    keys; both are merged with earlier parts on read until the table is compacted.

    With a ``base``, the store acts as a zero-copy clone: each table starts with the base's rows,
    and all changes are written under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, base: Source | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.base = base
        self._known_names: dict[str, list[str]] = {}
        self._known_finished: set[str] = set()

    @classmethod
    def new(cls, spark: SparkSession, prefix: str) -> FolderStore:
        """Create an empty store in the session's shared directory."""
        return cls(spark, new_scratch_path(spark, prefix))

    @classmethod
    def copy_of(cls, base: Source, prefix: str) -> FolderStore:
        """Create a writable zero-copy clone of ``base`` in the session's shared directory."""
        return cls(base.spark, new_scratch_path(base.spark, prefix), base)

    def location(self, table: Table) -> str:
        return f"{self.root}/{table.name.replace('.', '/')}"

    def exists(self, table: Table) -> bool:
        return bool(self._finished_parts(table)) or self._in_base(table)

    def has_load(self, table: Table, load_id: str) -> bool:
        return any(part.load == load_id for part in self._finished_parts(table))

    def read(self, table: Table) -> DataFrame:
        """Return the table's current snapshot, or an empty DataFrame if it was never written."""
        parts = self._live_parts(table)
        dfs = []
        if self._in_base(table) and not _filter_parts_by_mode(parts, "replace"):
            dfs.append(self.base.read(table))
        if data_parts := _filter_parts_by_mode(parts, "append", "gather", "replace"):
            dfs.append(self._scan(table, data_parts))
        if rewrite_parts := _filter_parts_by_mode(parts, "days"):
            dfs = self._with_rewritten_days(table, dfs, rewrite_parts)
        if change_parts := _get_pending_upserts(parts) + _filter_parts_by_mode(
            parts, "delete"
        ):
            dfs = self._changed(table, dfs, change_parts)
        return union_all(dfs).drop("part") if dfs else table.empty(self.spark)

    def read_load(self, table: Table, load_id: str) -> DataFrame:
        """Return the rows written by the given load."""
        data_parts = _filter_parts_by_mode(
            self._finished_parts(table), "append", "upsert", "replace"
        )
        parts = [part for part in data_parts if part.load == load_id]
        return (
            self._scan(table, parts).drop("part") if parts else table.empty(self.spark)
        )

    def append(self, table: Table, df: DataFrame, load_id: str | None = None) -> None:
        self._write(table, df, "append", load_id)

    def upsert(self, table: Table, df: DataFrame, load_id: str | None = None) -> None:
        self._write(table, df, "upsert", load_id)

    def delete(
        self, table: Table, keys_df: DataFrame, load_id: str | None = None
    ) -> None:
        self._write(table.keys_only(), keys_df, "delete", load_id)

    def replace(self, table: Table, df: DataFrame, load_id: str | None = None) -> None:
        self._write(table, df, "replace", load_id)

    def compact(self, table: Table, max_parts: int = 1) -> None:
        """Compact a table with more than ``max_parts`` parts into one with evenly sized files."""
        if len(self._live_parts(table)) > max_parts:
            self.replace(table, _rebalance_for_write(table, self.read(table)))

    def gather_appends(self, table: Table, max_parts: int = 1) -> None:
        """Compact the trailing appends into one part if there are more than ``max_parts``."""
        appends = _get_trailing_appends(self._live_parts(table))
        if len(appends) > max_parts:
            self._write(
                table,
                _rebalance_for_write(table, self._scan(table, appends)),
                "gather",
                None,
            )

    def compact_changed_days(self, table: Table, max_parts: int = 0) -> None:
        """Rewrite only the affected days if more than ``max_parts`` upserts are pending.

        The table's key must include ``date_key``.
        """
        upserts = _get_pending_upserts(self._live_parts(table))
        if len(upserts) > max_parts:
            changed_keys_df = self._scan(table.keys_only(), upserts)
            affected_df = filter_to_affected_days(
                self.read(table), changed_keys_df, "date_key"
            )
            partitioned_table = replace(table, partition_by=("date_key",))
            self._write(
                partitioned_table,
                affected_df.hint("rebalance", "date_key"),
                "days",
                None,
            )

    def _write(
        self, table: Table, df: DataFrame, mode: str, load_id: str | None
    ) -> None:
        if mode in ("upsert", "delete") and not table.key:
            raise ValueError(f"{table.name} has no key to match rows by")
        part_number = max((part.number for part in self._parts(table)), default=0) + 1
        part_name = f"part={part_number:09d}-{mode}"
        if load_id is not None:
            if not _LOAD_NAME_PATTERN.fullmatch(load_id):
                raise ValueError(
                    f"load name {load_id!r} must match {_LOAD_NAME_PATTERN.pattern}"
                )
            if self.has_load(table, load_id):
                return
            part_name += f"-{load_id}"
        df = table.conform(df)
        if table.sort_by:
            df = df.sortWithinPartitions(*table.partition_by, *table.sort_by)
        (
            df.write.format(table.file_format)
            .options(**_WRITE_OPTIONS[table.file_format])
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .partitionBy(*table.partition_by)
            .save(f"{self.location(table)}/{part_name}")
        )
        self._known_names[table.name] = list(
            {*self._known_names[table.name], part_name}
        )

    def _with_rewritten_days(
        self, table: Table, dfs: list[DataFrame], rewrite_parts: list[_Part]
    ) -> list[DataFrame]:
        """Replace each rewritten day's older rows with the latest version of its partition."""
        latest_by_day = {
            name.removeprefix("date_key="): part._replace(
                folder=f"{part.folder}/{name}"
            )
            for part in rewrite_parts
            for name in filesystem.list_names(self.spark, part.folder)
            if name.startswith("date_key=")
        }
        if not latest_by_day:
            return dfs
        map_args = ", ".join(
            f"{day}, '{part.number:09d}'" for day, part in latest_by_day.items()
        )
        tagged_dfs = (
            df.selectExpr("*", f"map({map_args})[date_key] AS changed_in") for df in dfs
        )
        retained_dfs = (
            df.filter(
                f"changed_in IS NULL OR NOT {_build_written_before_predicate(df) or 'true'}"
            ).drop("changed_in")
            for df in tagged_dfs
        )
        return [
            *retained_dfs,
            self._scan(table, list(latest_by_day.values())).select(
                *table.columns, "part"
            ),
        ]

    def _changed(
        self, table: Table, dfs: list[DataFrame], change_parts: list[_Part]
    ) -> list[DataFrame]:
        """Drop superseded rows and add each key's latest change, unless that change is a delete."""
        tables_by_mode = {"upsert": table, "delete": table.keys_only()}
        changes_df = union_all(
            self._scan(mode_table, parts).withColumn("stays", F.lit(mode == "upsert"))
            for mode, mode_table in tables_by_mode.items()
            if (parts := _filter_parts_by_mode(change_parts, mode))
        )
        keys_df = changes_df.select(*table.key, F.col("part").alias("changed_in"))
        unchanged_dfs = [
            join_alike(
                df, keys_df, table.key, "left_anti", _build_written_before_predicate(df)
            )
            for df in dfs
        ]
        if len(change_parts) > 1:
            changes_df = first_per_group(changes_df, table.key, [F.desc("part")])
        return [
            table.empty(self.spark),
            *unchanged_dfs,
            changes_df.filter("stays").drop("stays", "place"),
        ]

    def _scan(self, table: Table, parts: list[_Part]) -> DataFrame:
        """Read the given parts, with a ``part`` column identifying each row's source part."""
        return (
            self.spark.read.format(table.file_format)
            .schema(table.schema)
            .options(basePath=self.location(table), **_READ_OPTIONS[table.file_format])
            .load([part.folder for part in parts])
        )

    def _in_base(self, table: Table) -> bool:
        return self.base is not None and self.base.exists(table)

    def _parts(self, table: Table) -> list[_Part]:
        location = self.location(table)
        names = filesystem.list_names(
            self.spark, location, self._known_names.get(table.name, ())
        )
        self._known_names[table.name] = names
        matches = map(_PART_NAME_PATTERN.fullmatch, names)
        parts = (
            _Part(int(m[1]), m[2], m[3], f"{location}/{m[0]}") for m in matches if m
        )
        return sorted(parts, key=lambda part: part.number)

    def _finished_parts(self, table: Table) -> list[_Part]:
        return [part for part in self._parts(table) if self._is_finished(part)]

    def _is_finished(self, part: _Part) -> bool:
        if part.folder not in self._known_finished:
            if not filesystem.exists(self.spark, f"{part.folder}/_SUCCESS"):
                return False
            self._known_finished.add(part.folder)
        return True

    def _live_parts(self, table: Table) -> list[_Part]:
        """Return committed parts from the last replace onward, skipping appends since compacted."""
        live_parts = []
        for part in self._finished_parts(table):
            if part.mode == "replace":
                live_parts.clear()
            elif part.mode == "gather":
                del live_parts[
                    len(live_parts) - len(_get_trailing_appends(live_parts)) :
                ]
            live_parts.append(part)
        return live_parts


def _filter_parts_by_mode(parts: list[_Part], *modes: str) -> list[_Part]:
    return [part for part in parts if part.mode in modes]


def _get_trailing_appends(parts: list[_Part]) -> list[_Part]:
    """Return the consecutive appends at the end of ``parts``, newest first."""
    return list(takewhile(lambda part: part.mode == "append", reversed(parts)))


def _rebalance_for_write(table: Table, df: DataFrame) -> DataFrame:
    return df.hint("rebalance", *table.partition_by, *table.sort_by)


def _get_pending_upserts(parts: list[_Part]) -> list[_Part]:
    """Return the upserts written since the last day-level compaction."""
    last_compaction = max(
        (part.number for part in _filter_parts_by_mode(parts, "days")), default=0
    )
    return [
        part
        for part in _filter_parts_by_mode(parts, "upsert")
        if part.number > last_compaction
    ]


def _build_written_before_predicate(df: DataFrame) -> str | None:
    """Return a SQL predicate for rows predating a change, or None for base rows, which all do."""
    return "part < changed_in" if "part" in df.columns else None
