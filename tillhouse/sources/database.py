"""JDBC table storage in a relational database that enforces key constraints."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import ConfigurationError
from tillhouse.schema import NORMALIZED_TABLES, TEXT, Table
from tillhouse.sources.scratch import is_local_mode

SETTINGS_PREFIX = "spark.tillhouse.jdbc."

# The widest string type that both PostgreSQL and Derby can compare and index.
_TEXT_TYPE = "VARCHAR(32672)"
_DERBY_DROPPED_STATE = "08006"

_LOAD_LOG = Table(
    "etl.load", {"table_name": TEXT, "load": TEXT}, key=("table_name", "load")
)


@dataclass(frozen=True)
class DatabaseSettings:
    """JDBC URL, connection properties, connection limit and batch size."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    @classmethod
    def from_session(
        cls, spark: SparkSession, default_url: str | None = None
    ) -> DatabaseSettings:
        """Read the settings ``spark.tillhouse.jdbc.*``.

        Those other than ``url``, ``connections`` and ``batchRows``, such as ``user`` and
        ``password``, become properties of every connection. ``driver`` names the JDBC class.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        url = settings.pop("url", default_url)
        if not url:
            raise ConfigurationError(
                f"set {SETTINGS_PREFIX}url to the address of the database"
            )
        max_connections = int(settings.pop("connections", cls.connections))
        batch_size = int(settings.pop("batchRows", cls.batch_rows))
        return cls(url, settings, max_connections, batch_size)


class DatabaseStore:
    """A store that maps each warehouse layer to a database schema.

    Executors write to a staging table in parallel, then a single transaction applies the rows to
    the target. A task retried after committing only creates duplicates in staging, which are
    removed on insert. A constraint violation rolls back, leaving the target unchanged.
    """

    def __init__(self, spark: SparkSession, settings: DatabaseSettings):
        self.spark = spark
        self.settings = settings

    def create_tables(
        self,
        tables: Sequence[Table],
        without_nulls: Sequence[Table] = NORMALIZED_TABLES,
    ) -> None:
        """Create any missing tables. Parent tables must be listed before their children."""
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            for table in (_LOAD_LOG, *tables):
                layer = table.name.split(".")[0]
                if not _has_row(metadata.getSchemas(None, layer)):
                    _execute_update(connection, f'CREATE SCHEMA "{layer}"')
                if not _table_exists(connection, table):
                    _execute_update(
                        connection,
                        build_create_table_sql(table, table in without_nulls),
                    )

    def exists(self, table: Table) -> bool:
        with self._transaction() as connection:
            if not _table_exists(connection, table):
                return False
            log_query = f'SELECT 1 FROM {_quote_table_name(_LOAD_LOG.name)} WHERE "table_name" = ?'
            return _query_has_rows(
                connection, f"SELECT 1 FROM {_quote_table_name(table.name)}"
            ) or (
                _table_exists(connection, _LOAD_LOG)
                and _query_has_rows(connection, log_query, table.name)
            )

    def has_load(self, table: Table, load_id: str) -> bool:
        query = f'SELECT 1 FROM {_quote_table_name(_LOAD_LOG.name)} WHERE "table_name" = ? AND "load" = ?'
        with self._transaction() as connection:
            return _query_has_rows(connection, query, table.name, load_id)

    def read(self, table: Table) -> DataFrame:
        """Read the table over parallel JDBC connections, partitioned by key range."""
        options = self._options(table.name) | self._key_ranges(table)
        reader = self.spark.read.format("jdbc").option(
            "fetchsize", self.settings.batch_rows
        )
        return table.conform(reader.options(**options).load())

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

    def _write(
        self, table: Table, df: DataFrame, mode: str, load_id: str | None
    ) -> None:
        if not table.key:
            raise ValueError(
                f"{table.name} has no key, so retried rows could not be told apart"
            )
        if load_id is not None and self.has_load(table, load_id):
            return
        target = _quote_table_name(table.name)
        columns = _format_column_list(table.columns)
        select_list = ", ".join(
            f'CAST("{name}" AS {_to_database_type(sql_type)})'
            for name, sql_type in table.types.items()
        )
        with self._staged(table, df) as staging, self._transaction() as connection:
            if mode == "replace":
                _execute_update(connection, f"DELETE FROM {target}")
            elif mode in ("upsert", "delete"):
                key_condition = " AND ".join(
                    f's."{name}" = {target}."{name}"' for name in table.key
                )
                is_staged = f"EXISTS (SELECT 1 FROM {staging} s WHERE {key_condition})"
                _execute_update(connection, f"DELETE FROM {target} WHERE {is_staged}")
            if mode != "delete":
                staging_query = f"SELECT DISTINCT {select_list} FROM {staging}"
                _execute_update(
                    connection, f"INSERT INTO {target} ({columns}) {staging_query}"
                )
            if load_id is not None:
                log_insert_sql = (
                    f"INSERT INTO {_quote_table_name(_LOAD_LOG.name)} VALUES (?, ?)"
                )
                _execute_update(connection, log_insert_sql, table.name, load_id)

    @contextmanager
    def _staged(self, table: Table, df: DataFrame) -> Iterator[str]:
        staging = Table(f"etl.staging_{uuid.uuid4().hex}", table.types)
        try:
            (
                table.conform(df)
                .write.format("jdbc")
                .options(**self._options(staging.name))
                .option("numPartitions", self.settings.connections)
                .option("batchsize", self.settings.batch_rows)
                .save()
            )
            yield _quote_table_name(staging.name)
        finally:
            with self._transaction() as connection:
                if _table_exists(connection, staging):
                    _execute_update(
                        connection, f"DROP TABLE {_quote_table_name(staging.name)}"
                    )

    def _key_ranges(self, table: Table) -> dict[str, str | int]:
        column = table.key[0]
        if table.types[column] == TEXT:
            return {}
        query = f'SELECT MIN("{column}"), MAX("{column}") FROM {_quote_table_name(table.name)}'
        with self._transaction() as connection, _prepare_statement(
            connection, query
        ) as statement:
            bounds = statement.executeQuery()
            bounds.next()
            lower_bound = bounds.getLong(1)
            upper_bound = bounds.getLong(2)
        num_batches = (upper_bound - lower_bound) // self.settings.batch_rows + 1
        return {
            "partitionColumn": column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": min(self.settings.connections, num_batches),
        }

    def _options(self, table_name: str) -> dict[str, str | int]:
        table_options = {
            "url": self.settings.url,
            "dbtable": _quote_table_name(table_name),
        }
        return {**self.settings.properties, **table_options}

    @contextmanager
    def _transaction(self) -> Iterator:
        with closing(
            _connect(self.spark, self.settings.url, self.settings.properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


@contextmanager
def configured_or_embedded_database(spark: SparkSession) -> Iterator[DatabaseStore]:
    """Yield a store for the configured database, or a temporary Derby database dropped on exit.

    Derby is bundled with Spark and runs in memory on the driver. Executors in other processes
    cannot access it, so a database must be configured when running on a cluster.
    """
    if spark.conf.get(f"{SETTINGS_PREFIX}url", None) or not is_local_mode(spark):
        yield DatabaseStore(spark, DatabaseSettings.from_session(spark))
        return
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", null_stream_method
    )
    settings = DatabaseSettings.from_session(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex}"
    )
    _connect(spark, f"{settings.url};create=true", settings.properties).close()
    try:
        yield DatabaseStore(spark, settings)
    finally:
        try:
            _connect(spark, f"{settings.url};drop=true", settings.properties)
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception.
            if error.java_exception.getSQLState() != _DERBY_DROPPED_STATE:
                raise


def build_create_table_sql(table: Table, without_nulls: bool) -> str:
    """Build a ``CREATE TABLE`` statement. Primary and foreign keys are always ``NOT NULL``."""
    required_columns = (
        table.columns if without_nulls else (*table.key, *table.references)
    )
    clauses = [
        f'"{name}" {_to_database_type(sql_type)}'
        + (" NOT NULL" if name in required_columns else "")
        for name, sql_type in table.types.items()
    ]
    clauses.append(f"PRIMARY KEY ({_format_column_list(table.key)})")
    clauses += [
        f'FOREIGN KEY ("{column}") REFERENCES {_quote_table_name(parent.name)} ("{parent.id}")'
        " ON DELETE RESTRICT"
        for column, parent in table.references.items()
    ]
    return (
        f"CREATE TABLE {_quote_table_name(table.name)} (\n  "
        + ",\n  ".join(clauses)
        + "\n)"
    )


def _to_database_type(sql_type: str) -> str:
    return _TEXT_TYPE if sql_type == TEXT else sql_type.upper()


def _quote_table_name(table_name: str) -> str:
    return ".".join(f'"{identifier}"' for identifier in table_name.split("."))


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)


def _connect(spark: SparkSession, url: str, properties: Mapping[str, str]):
    java_properties = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    if "driver" not in properties:
        return spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)
    connection = _load_driver(spark, properties["driver"]).connect(url, java_properties)
    if connection is None:
        raise ConfigurationError(
            f"{properties['driver']} does not accept the database's address"
        )
    return connection


def _load_driver(spark: SparkSession, class_name: str):
    """Load a JDBC driver with the context class loader; ``DriverManager`` cannot see ``--jars``."""
    loader = spark._jvm.java.lang.Thread.currentThread().getContextClassLoader()
    try:
        return loader.loadClass(class_name).newInstance()
    except Py4JJavaError as error:
        raise ConfigurationError(
            f"cannot load {class_name}; check {SETTINGS_PREFIX}driver and the class path"
        ) from error


@contextmanager
def _prepare_statement(connection, sql: str, *texts: str) -> Iterator:
    with closing(connection.prepareStatement(sql)) as statement:
        for position, value in enumerate(texts, start=1):
            statement.setString(position, value)
        yield statement


def _execute_update(connection, sql: str, *texts: str) -> None:
    with _prepare_statement(connection, sql, *texts) as statement:
        statement.executeUpdate()


def _query_has_rows(connection, query: str, *texts: str) -> bool:
    with _prepare_statement(connection, query, *texts) as statement:
        statement.setMaxRows(1)
        return _has_row(statement.executeQuery())


def _table_exists(connection, table: Table) -> bool:
    layer, name = table.name.split(".")
    return _has_row(connection.getMetaData().getTables(None, layer, name, None))


def _has_row(result_set) -> bool:
    with closing(result_set):
        return result_set.next()
