"""Test helpers for building small tables and comparing results."""

import csv
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillhouse.definitions import build_sql_definition
from tillhouse.schema import (
    NORMALIZED_TABLES,
    TILL_HEADER,
    TILL_LINES,
    TILL_ROWS,
    TILL_TYPES,
    Table,
)
from tillhouse.sources.folders import FolderStore

INPUT_TABLES = (TILL_ROWS, TILL_LINES, *NORMALIZED_TABLES)

# Disable broadcast joins and partition coalescing so small inputs execute like large ones.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_EXCHANGE_ROW_METRICS = {
    "Exchange": "shuffleRecordsWritten",
    "BroadcastExchange": "numOutputRows",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Crash(Exception):
    """Raised to simulate a job being killed."""


class CrashingStore(FolderStore):
    """A FolderStore over the same data that raises ``Crash`` before writing to ``fatal_table``."""

    def __init__(self, store: FolderStore, fatal_table: Table):
        super().__init__(store.spark, store.root, store.base)
        self.fatal_table = fatal_table

    def append(self, table, rows, load=None):
        self._crash_at(table)
        super().append(table, rows, load)

    def upsert(self, table, rows, load=None):
        self._crash_at(table)
        super().upsert(table, rows, load)

    def delete(self, table, keys, load=None):
        self._crash_at(table)
        super().delete(table, keys, load)

    def replace(self, table, rows, load=None):
        self._crash_at(table)
        super().replace(table, rows, load)

    def _crash_at(self, table: Table) -> None:
        if table is self.fatal_table:
            raise Crash(table.name)


def make_till_row(**changes) -> dict:
    """Build a valid till row, overriding fields with ``changes``."""
    return {
        "invoice": "100-10-1000",
        "branch": "North",
        "city": "Aston",
        "customertype": "member",
        "gender": "woman",
        "productline": "Tea",
        "unitprice": Decimal("10.00"),
        "quantity": 2,
        "tax": Decimal("1.0000"),
        "total": "21.0000",
        "sale_date": "1/5/2019",
        "sale_time": "13:08",
        "paymenttype": "cash",
        "rating": Decimal("7.5"),
        "received_at": datetime(2019, 1, 5, 14),
    } | changes


def order(order_id: int, **changes) -> dict:
    """Build a valid order with all foreign keys set to 0, overriding fields with ``changes``."""
    return {
        "order_id": order_id,
        "branch_id": 0,
        "customer_id": 0,
        "product_id": 0,
        "paymenttype_id": 0,
        "invoice": "100-10-1000",
        "quantity": 2,
        "tax": Decimal("1.0000"),
        "dt": datetime(2019, 1, 5, 13, 8),
    } | changes


def make_arrow_table(table: Table, rows: Sequence[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Naive timestamps are UTC."""
    schema = pa.schema(
        (name, _to_arrow_type(sql_type)) for name, sql_type in table.types.items()
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, table: Table, rows: Sequence[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_data_folder(folder: Path, tables: Mapping[Table, Sequence]) -> str:
    """Write each input table to ``folder`` as Parquet, leaving unspecified tables empty."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table, tables.get(table, []))
        pq.write_table(arrow_table, folder / f"{table.flat_name}.parquet")
    return str(folder)


def write_till_file(path: Path, rows: Sequence[Mapping]) -> str:
    """Write till rows to a CSV file with a header, using empty fields for nulls."""
    with path.open("w", newline="", encoding="utf-8") as file:
        file.write(f"{TILL_HEADER}\r\n")
        csv.DictWriter(file, TILL_TYPES, extrasaction="ignore").writerows(rows)
    return str(path)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            name = table.flat_name
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, build_sql_definition(name))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    arrays = [table[name] for name in columns or table.column_names]
    normalized = [
        a.cast(pa.timestamp("us")) if pa.types.is_timestamp(a.type) else a
        for a in arrays
    ]
    return sorted(zip(*(array.to_pylist() for array in normalized)), key=_sort_key)


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert rows match on the expected columns, ignoring row order, with a tolerance for floats."""
    actual_rows = collect_sorted_rows(actual, *expected.column_names)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            assert row == tuple(map(_approx_if_float, expected_row))


def get_query_plan(rows: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    explain_string = rows.sparkSession._jvm.PythonSQLUtils.explainString
    return explain_string(rows._jdf.queryExecution(), "formatted")


def shuffled_rows(rows: DataFrame) -> int:
    """Execute the DataFrame and return the total number of rows shuffled or broadcast."""

    def count_exchange_rows(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_exchange_rows(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_exchange_rows(node.plan())
        metric = _EXCHANGE_ROW_METRICS.get(name)
        children = node.children()
        child_total = sum(
            count_exchange_rows(children.apply(i)) for i in range(children.size())
        )
        return child_total + (node.metrics().apply(metric).value() if metric else 0)

    rows.collect()
    return count_exchange_rows(rows._jdf.queryExecution().executedPlan())


@contextmanager
def watching_writes(look: Callable[[DataFrame], object]) -> Iterator[list]:
    """Capture the result of ``look(df)`` for each DataFrame written to Parquet or a table."""
    captured = []

    def wrap_write(write: Callable) -> Callable:
        def inspect_and_write(writer: DataFrameWriter, *args, **kwargs):
            captured.append(look(writer._df))
            return write(writer, *args, **kwargs)

        return inspect_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
            )
        yield captured


def get_file_mtimes(folder: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_arrow_type(sql_type: str) -> pa.DataType:
    if sql_type.startswith("decimal"):
        return pa.decimal128(*map(int, re.findall(r"\d+", sql_type)))
    return _ARROW_TYPES[sql_type]


def _sort_key(row: tuple) -> list:
    return [
        (cell is None, 0 if cell is None or isinstance(cell, float) else cell)
        for cell in row
    ]


def _approx_if_float(cell):
    return pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell
