"""Streaming jobs that load rows into the clean table, the normalised store or the star schema."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import InputError
from tillhouse.functions.times import date_key, utc_day
from tillhouse.operators.days import filter_to_affected_days
from tillhouse.operators.frames import literal_rows
from tillhouse.operators.joins import join_alike
from tillhouse.operators.parallel import run_parallel
from tillhouse.plans.dimensions import DIMENSIONS
from tillhouse.plans.intake import filter_complete_rows, incomplete_rows, with_sale_time
from tillhouse.plans.normalize import load_rows
from tillhouse.plans.star import cover_facts, load_orders, today
from tillhouse.schema import (
    FACT_ORDER,
    INCOMPLETE_ROWS,
    RETAINED_COLUMNS,
    RETAINED_TYPES,
    NORMALIZED_TABLES,
    ORDER,
    REJECTED_ORDER,
    TEXT,
    TILL_ROWS,
    UNDATED_ROWS,
    Table,
)
from tillhouse.sources.folders import FolderStore
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.runner import StreamJob

CLEAN_ARRIVALS = Table("intake.clean", RETAINED_TYPES | {"source_file": TEXT})
INCOMPLETE_ARRIVALS = Table(
    "quarantine.arrivals",
    {**INCOMPLETE_ROWS.types, "source_file": TEXT},
    file_format="csv",
)
DEDUPLICATED_ARRIVALS = Table(
    "intake.first_copies", RETAINED_TYPES | {"date_key": "int"}, sort_by=("date_key",)
)

_RUN_DATES = Table("log.run_date", {"run_date": "date"})


def ingest_files() -> StreamJob:
    """Build a job that routes each row of incoming till files to the clean table or quarantine."""

    def write(store: FolderStore, batch_df: DataFrame, load: str) -> None:
        batch_df.persist()
        try:
            run_parallel(
                store.spark,
                lambda: store.append(
                    CLEAN_ARRIVALS, filter_complete_rows(batch_df), load
                ),
                lambda: store.append(
                    INCOMPLETE_ARRIVALS, incomplete_rows(batch_df), load
                ),
            )
        finally:
            batch_df.unpersist()

    output_tables = (CLEAN_ARRIVALS, INCOMPLETE_ARRIVALS)
    return StreamJob(
        "ingest-files", None, CLEAN_ARRIVALS.conform, write, appends=output_tables
    )


def drop_repeats() -> StreamJob:
    """Build a job that deduplicates till rows on all retained columns across the full history.

    Duplicates share a sale date key (0 if there is no valid date), so only the batch's dates are
    scanned. Stored rows are first semi-joined to the batch, rather than the reverse, so that a
    small batch is the broadcast side and the stored rows are not shuffled.
    """

    def prepare(stream_df: DataFrame) -> DataFrame:
        sale_date_key = F.zeroifnull(date_key(utc_day())).alias("date_key")
        return with_sale_time(stream_df).select(*RETAINED_COLUMNS, sale_date_key)

    def write(store: FolderStore, batch_df: DataFrame, load: str) -> None:
        new_df = batch_df.distinct()
        if store.exists(DEDUPLICATED_ARRIVALS):
            new_df = materialize(new_df)
            existing_df = filter_to_affected_days(
                store.read(DEDUPLICATED_ARRIVALS), new_df, "date_key"
            )
            duplicates_df = join_alike(
                existing_df, new_df, DEDUPLICATED_ARRIVALS.columns, "left_semi"
            )
            new_df = join_alike(
                new_df, duplicates_df, DEDUPLICATED_ARRIVALS.columns, "left_anti"
            )
        store.append(DEDUPLICATED_ARRIVALS, new_df, load)

    return StreamJob(
        "drop-repeats", TILL_ROWS, prepare, write, appends=(DEDUPLICATED_ARRIVALS,)
    )


def build_normalization_job() -> StreamJob:
    """Build a job that loads till rows into the normalised store and its quarantine tables."""

    def prepare(stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*RETAINED_COLUMNS)

    def write(store: FolderStore, batch_df: DataFrame, load: str) -> None:
        load_rows(batch_df, store, store, load)

    output_tables = (*NORMALIZED_TABLES, INCOMPLETE_ROWS, UNDATED_ROWS)
    return StreamJob("normalize", TILL_ROWS, prepare, write, appends=output_tables)


def load_files() -> StreamJob:
    """Build a variant of ``build_normalization_job`` that reads incoming till files directly."""
    return replace(build_normalization_job(), name="load-files", source=None)


def build_fact_load_job(run_date: date | None = None) -> StreamJob:
    """Build a job that loads orders as facts or rejects, based on the existing dimensions.

    Without a run date, a batch is validated as of the date of its first attempt. That date is
    persisted so that a retry after midnight cannot write an order to both tables. If the star
    schema has a date dimension, it is extended to cover the new facts.
    """

    def write(star: FolderStore, orders: DataFrame, load: str) -> None:
        if not all(star.exists(dimension.table) for dimension in DIMENSIONS):
            raise InputError(
                f"{star.root} lacks a dimension, so every order would be rejected"
            )
        effective_run_date = run_date or _get_first_attempt_date(star, load)
        cover_facts(star, orders, effective_run_date)
        load_orders(star, orders, effective_run_date, load)

    return StreamJob(
        "facts", ORDER, ORDER.conform, write, appends=(FACT_ORDER, REJECTED_ORDER)
    )


def _get_first_attempt_date(star: FolderStore, load: str) -> date:
    star.append(
        _RUN_DATES, literal_rows(star.spark, _RUN_DATES.types, [(today(),)]), load
    )
    return star.read_load(_RUN_DATES, load).first().run_date
