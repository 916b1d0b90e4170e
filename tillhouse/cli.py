"""Load, maintain and query a retail sales warehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.catalog import QUERIES
from tillhouse.errors import ConfigurationError, WarehouseError
from tillhouse.periods import HOLIDAYS, TRADING_PERIOD, Period
from tillhouse.plans import deliveries, history, maintenance, sequences
from tillhouse.plans.handover import hand_over, publish_star
from tillhouse.plans.normalize import load_files
from tillhouse.plans.repair import reload_quarantine
from tillhouse.plans.star import add_sales, replay_rejects, restate_orders, today
from tillhouse.plans.warehouse import Warehouse, build_star
from tillhouse.plans.withdrawal import withdraw_files
from tillhouse.reports.dashboards import DASHBOARD_PANELS, refresh_panels
from tillhouse.schema import (
    FACT_ORDER,
    NORMALIZED_TABLES,
    QUARANTINE_TABLES,
    RELEASED_ROWS,
    STAR_TABLES,
    TILL_ROWS,
    Table,
)
from tillhouse.session import get_spark_session
from tillhouse.sources.database import SETTINGS_PREFIX, DatabaseSettings, DatabaseStore
from tillhouse.sources.folders import DataFolder, FolderStore
from tillhouse.sources.store import Source, Store, create_views
from tillhouse.sources.till_files import fingerprint_delivery, read_till_files
from tillhouse.streaming import loads, runner, sessions, totals

log = logging.getLogger("tillhouse")

DATABASE = "database"

_STORE_TABLES = (
    *NORMALIZED_TABLES,
    sequences.KEY_SEQUENCES,
    deliveries.ORDER_CORRECTIONS,
)
_ALL_TABLES = (
    *QUARANTINE_TABLES,
    RELEASED_ROWS,
    *_STORE_TABLES,
    *STAR_TABLES,
    DASHBOARD_PANELS,
    history.DAILY_TOTALS,
    history.BRANCH_VERSIONS,
    loads.CLEAN_ARRIVALS,
    loads.INCOMPLETE_ARRIVALS,
    loads.DEDUPLICATED_ARRIVALS,
    totals.LATEST_SALES,
    totals.HOURLY_REVENUE,
    totals.QUALITY_ALERTS,
    sessions.TRADING_SESSIONS,
)

_STREAMING_JOBS = {
    job.name: job
    for job in (
        loads.ingest_files(),
        loads.drop_repeats(),
        loads.build_normalization_job(),
        loads.load_files(),
        loads.build_fact_load_job(),
        totals.build_sales_upsert_job(),
        totals.build_hourly_revenue_job(),
        totals.build_quality_alerts_job(),
        sessions.build_sessionization_job(),
    )
}

_LOCATION_HELP = (
    f"a folder, or '{DATABASE}' for the one that {SETTINGS_PREFIX}url names"
)

# Each command parameter maps to a CLI option; parameters without a default are required.
_OPTIONS = {
    "files": {"help": "till CSV files: a file, a folder or a pattern"},
    "rows": {"help": "Parquet files of typed till rows with received_at"},
    "arrivals": {"help": "the folder that new files arrive in"},
    "quarantine": {"help": "the folder for rows that cannot be stored"},
    "store": {"help": f"the normalised store: {_LOCATION_HELP}"},
    "star": {"help": f"the star: {_LOCATION_HELP}"},
    "folder": {"help": "the folder with the tables to work on"},
    "data": {"help": "a data folder, or the folder of a loaded store"},
    "output": {
        "help": "a new folder for the result as Parquet; without it some rows are shown"
    },
    "load": {"help": "a name for this load; a finished load is not repeated"},
    "batch": {
        "type": int,
        "help": "the number of this batch; a batch counts only once",
    },
    "run_date": {
        "type": date.fromisoformat,
        "help": "later orders are rejected (default: today)",
    },
    "period": {
        "type": Period.parse,
        "help": "the days to cover, as 2019-01-01..2019-03-30",
    },
    "holidays": {
        "type": int,
        "nargs": "+",
        "help": "the calendar's holidays, as yyyyMMdd",
    },
    "statement": {"help": "Spark SQL over tables such as nds_order and dds_fact_order"},
    "since": {"type": date.fromisoformat, "help": "the first day to add"},
    "before": {"type": date.fromisoformat, "help": "the day after the last one to add"},
    "months": {"type": int, "nargs": "+", "help": "only these months, as yyyyMM"},
    "interval": {
        "help": "such as '5 minutes'; without it the job stops when it has caught up"
    },
    "job": {"choices": list(_STREAMING_JOBS)},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one from list-queries",
    },
}


def load_store(
    spark: SparkSession, files: str, quarantine: str, store: str, load=None
) -> None:
    """Load till files into the nine normalised tables."""
    print(
        load_files(
            files, _open_store(spark, store), FolderStore(spark, quarantine), load
        )
    )


def load_star(
    spark: SparkSession,
    store: str,
    star: str,
    run_date=None,
    period=TRADING_PERIOD,
    holidays=HOLIDAYS,
) -> None:
    """Build the calendar, dimension, fact and reject tables from the normalised store."""
    source = _open_source(spark, store)
    target = _open_star_store(spark, star)
    build_star(
        source, target, run_date, period, extend_calendar=True, holidays=holidays
    )


def run(
    spark: SparkSession,
    files: str,
    quarantine: str,
    store: str,
    star: str,
    run_date=None,
    period=TRADING_PERIOD,
    holidays=HOLIDAYS,
) -> None:
    """Run load-store and load-star, then show a summary of the output tables."""
    stores = (
        FolderStore(spark, quarantine),
        _open_store(spark, store),
        _open_star_store(spark, star),
    )
    warehouse = Warehouse(*stores, period, holidays)
    print(warehouse.run(files, run_date, extend_calendar=True))
    warehouse.summary().orderBy("table_name").show(truncate=False)


def nightly(
    spark: SparkSession,
    files: str,
    quarantine: str,
    store: str,
    star: str,
    run_date=None,
) -> None:
    """Append till files to the store, then refresh the star schema and its calendar."""
    warehouse = Warehouse(
        FolderStore(spark, quarantine),
        _open_store(spark, store),
        _open_star_store(spark, star),
    )
    till_df = read_till_files(spark, files)
    load_id = fingerprint_delivery(spark, files)
    print(warehouse.run_nightly(till_df, load_id, run_date))


def withdraw(
    spark: SparkSession, files: str, quarantine: str, store: str, star: str
) -> None:
    """Roll back everything that run or load-store loaded from the given till files."""
    warehouse = Warehouse(
        FolderStore(spark, quarantine),
        _open_store(spark, store),
        _open_star_store(spark, star),
    )
    withdraw_files(warehouse, files)


def append(
    spark: SparkSession, files: str, quarantine: str, store: str, load=None
) -> None:
    """Append sales from till files, skipping those already in the store."""
    till_df = read_till_files(spark, files)
    load = load or fingerprint_delivery(spark, files)
    quarantine_store = FolderStore(spark, quarantine)
    print(
        deliveries.append_new_sales(
            till_df, _open_store(spark, store), quarantine_store, load
        )
    )


def merge(
    spark: SparkSession, rows: str, quarantine: str, store: str, load: str
) -> None:
    """Upsert sales: update stored orders that were resent and insert new ones."""
    delivery_df = _read_till_rows(spark, rows)
    quarantine_store = FolderStore(spark, quarantine)
    print(
        deliveries.merge_corrections(
            delivery_df, _open_store(spark, store), quarantine_store, load
        )
    )


def repair(spark: SparkSession, quarantine: str, store: str, load: str) -> None:
    """Reload quarantined rows whose city, tax, date or time can be repaired."""
    print(
        reload_quarantine(
            _open_store(spark, store), FolderStore(spark, quarantine), load
        )
    )


def advance_sequences(spark: SparkSession, store: str) -> None:
    """Advance the key sequences after external writers have added rows to the store."""
    sequences.advance_sequences(_open_store(spark, store)).show()


def export_store(spark: SparkSession, data: str, quarantine: str, load: str) -> None:
    """Append a store to the database, quarantining orphan rows."""
    source = DataFolder(spark, data)
    quarantine_store = FolderStore(spark, quarantine)
    hand_over(source, _open_store(spark, DATABASE), quarantine_store, load)


def export_star(spark: SparkSession, data: str, quarantine: str, load: str) -> None:
    """Append a star schema to the database, quarantining rows with no name and their facts."""
    database = DatabaseStore(spark, DatabaseSettings.from_session(spark))
    database.create_tables(STAR_TABLES, without_nulls=(FACT_ORDER, *FACT_ORDER.parents))
    publish_star(
        DataFolder(spark, data), database, FolderStore(spark, quarantine), load
    )


def refresh_star(
    spark: SparkSession, store: str, star: str, since=None, before=None, run_date=None
) -> None:
    """Load the sales in a date range, and their dimension rows, into the star schema."""
    add_sales(
        _open_source(spark, store),
        _open_star_store(spark, star),
        run_date,
        since,
        before,
    )


def retry_rejects(spark: SparkSession, star: str, run_date=None) -> None:
    """Move rejected orders that now pass validation into the fact table."""
    print(
        f"{replay_rejects(_open_star_store(spark, star), run_date)} orders became facts"
    )


def correct_star(
    spark: SparkSession, store: str, star: str, load: str, run_date=None
) -> None:
    """Propagate a merge's corrections from the store to the fact and reject tables."""
    source = _open_source(spark, store)
    corrections_df = source.read(deliveries.ORDER_CORRECTIONS).filter(
        F.col("load") == load
    )
    restate_orders(source, _open_star_store(spark, star), corrections_df, run_date)


def refresh_dashboards(
    spark: SparkSession, star: str, folder: str, months=None
) -> None:
    """Recompute the dashboard panels in the folder from the star schema."""
    refresh_panels(_open_star_store(spark, star), FolderStore(spark, folder), months)


def restate(spark: SparkSession, rows: str, folder: str, batch: int) -> None:
    """Merge a batch of till rows into the daily branch totals."""
    history.restate_daily_totals(
        FolderStore(spark, folder), _read_till_rows(spark, rows), batch
    )


def track_branches(spark: SparkSession, rows: str, folder: str, run_date=None) -> None:
    """Rebuild the versioned branch dimension from all till rows."""
    versions_df = history.build_branch_versions(
        _read_till_rows(spark, rows), run_date or today()
    )
    FolderStore(spark, folder).replace(history.BRANCH_VERSIONS, versions_df)


def merge_products(spark: SparkSession, folder: str) -> None:
    """Deduplicate products and remap orders to the surviving product ids."""
    remapped_df = maintenance.merge_duplicate_products(FolderStore(spark, folder))
    print(f"{remapped_df.count()} orders changed their product id")


def remove_doubles(spark: SparkSession, store: str, star: str) -> None:
    """Delete duplicate orders loaded under a new id from the store and the star schema."""
    removed_df = maintenance.remove_double_loads(
        _open_store(spark, store), _open_star_store(spark, star)
    )
    print(f"{removed_df.count()} orders were removed")


def purge(spark: SparkSession, folder: str) -> None:
    """Delete branches, customers, products and payment types that no order references."""
    usage_df = maintenance.purge_unused_parents(FolderStore(spark, folder))
    usage_df.groupBy("table_name", "action").count().show()


def compact_tables(spark: SparkSession, folder: str) -> None:
    """Compact the small files that repeated loads leave in each table."""
    store = FolderStore(spark, folder)
    for table in _ALL_TABLES:
        store.compact(table)


def stream(
    spark: SparkSession, job: str, arrivals: str, folder: str, interval=None
) -> None:
    """Run a streaming job on incoming files, resuming from its last checkpoint."""
    runner.start(
        _STREAMING_JOBS[job], arrivals, FolderStore(spark, folder), interval
    ).awaitTermination()


def query(
    spark: SparkSession, name: str, data: str, output=None, run_date=None, period=None
) -> None:
    """Run an audit, report, estimate or model, or dry-run a job on a copy of the data."""
    query_kwargs = {
        key: value
        for key, value in (("run_date", run_date), ("period", period))
        if value
    }
    if (
        unsupported := query_kwargs.keys()
        - inspect.signature(QUERIES[name]).parameters.keys()
    ):
        raise ConfigurationError(
            f"{name} takes no --{_to_kebab_case(min(unsupported))}"
        )
    _write_or_show(QUERIES[name](spark, data, **query_kwargs), output)


def sql(spark: SparkSession, data: str, statement: str, output=None) -> None:
    """Run a Spark SQL query against the current contents of the tables."""
    create_views(_open_source(spark, data), (TILL_ROWS, *_ALL_TABLES))
    _write_or_show(spark.sql(statement), output)


COMMANDS = (
    load_store,
    load_star,
    run,
    nightly,
    withdraw,
    append,
    merge,
    repair,
    advance_sequences,
    export_store,
    export_star,
    refresh_star,
    retry_rejects,
    correct_star,
    refresh_dashboards,
    restate,
    track_branches,
    merge_products,
    remove_doubles,
    purge,
    compact_tables,
    stream,
    query,
    sql,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, function in sorted(QUERIES.items()):
            print(f"{name:28}{_get_docstring_summary(function)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        command(spark or get_spark_session(f"tillhouse {command.__name__}"), **options)
    except WarehouseError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = _get_docstring_summary(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            subparser.add_argument(
                f"--{_to_kebab_case(name)}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[name],
            )
    subparsers.add_parser("list-queries", help="List the queries.").set_defaults(
        command=None
    )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)


def _read_till_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TILL_ROWS.schema).parquet(path)


def _open_source(spark: SparkSession, location: str) -> Source:
    if location == DATABASE:
        return DatabaseStore(spark, DatabaseSettings.from_session(spark))
    return DataFolder(spark, location)


def _open_store(
    spark: SparkSession, location: str, tables: Sequence[Table] = _STORE_TABLES
) -> Store:
    if location != DATABASE:
        return FolderStore(spark, location)
    database = DatabaseStore(spark, DatabaseSettings.from_session(spark))
    database.create_tables(tables)
    return database


def _open_star_store(spark: SparkSession, location: str) -> Store:
    return _open_store(spark, location, STAR_TABLES)
