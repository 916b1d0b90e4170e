"""Delivery validation: stage loadable rows and quarantine invalid ones."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import all_not_null, null_column_names
from tillhouse.functions.times import parse_sale_timestamp
from tillhouse.operators.bloom import build_filter, probe_filter
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_alike
from tillhouse.operators.numbering import Numbering, number_rows_by_group, number_rows
from tillhouse.operators.parallel import run_parallel
from tillhouse.schema import (
    INCOMPLETE_ROWS,
    RETAINED_COLUMNS,
    RELEASED_ROWS,
    UNDATED_ROWS,
    Table,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store

log = logging.getLogger(__name__)

INCOMPLETE = "incomplete"
UNDATED = "bad_dt"
LOADED = "loaded"
KNOWN = "known"

# The Bloom filter of resent rows is broadcast, so its bit array is capped at 8 MB.
_RESENT_FILTER_BLOCKS = 2**18


@dataclass(frozen=True)
class Delivery:
    """A parsed delivery. Each row belongs to exactly one of its four partitions."""

    incomplete: Numbering
    undated: Numbering
    orders: Numbering
    known: Numbering

    @property
    def complete(self) -> DataFrame:
        return self.orders.rows.unionByName(self.undated.rows)


class CompletenessSplit(NamedTuple):
    """Till rows split by whether all required values are present."""

    complete: DataFrame
    incomplete: DataFrame


def is_complete() -> Column:
    """Check that all retained columns are non-null. Empty strings count as present."""
    return all_not_null(RETAINED_COLUMNS)


def filter_complete_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(is_complete())


def incomplete_rows(rows: DataFrame) -> DataFrame:
    """Return rows excluded by ``filter_complete_rows``, listing null columns in ``missing``."""
    return rows.filter(~is_complete()).withColumn(
        "missing", null_column_names(RETAINED_COLUMNS)
    )


def with_sale_time(rows: DataFrame) -> DataFrame:
    """Add the sale timestamp ``dt``, which is null unless the date and time are strictly valid."""
    return rows.withColumn("dt", parse_sale_timestamp())


def filter_dated_rows(rows: DataFrame) -> DataFrame:
    """Return the rows with a valid sale timestamp, added as ``dt``."""
    # Predicates cannot be pushed below a generator, so explode avoids reparsing for each filter.
    return rows.withColumn("dt", F.explode(F.array(parse_sale_timestamp()))).filter(
        "dt IS NOT NULL"
    )


def filter_loadable_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that can be loaded as orders, adding ``dt``."""
    return filter_dated_rows(filter_complete_rows(rows))


def undated_rows(rows: DataFrame) -> DataFrame:
    """Return the complete rows that ``filter_loadable_rows`` excludes for an invalid timestamp."""
    return filter_complete_rows(rows).filter(F.isnull(parse_sale_timestamp()))


def with_outcome(rows: DataFrame) -> DataFrame:
    """Add ``dt`` and each row's load ``outcome``."""
    outcome = (
        F.when(~is_complete(), INCOMPLETE)
        .when(F.isnull("dt"), UNDATED)
        .otherwise(LOADED)
    )
    return with_sale_time(rows).withColumn("outcome", outcome)


def stage_delivery(
    rows: DataFrame,
    extra_columns: Sequence[str] = (),
    known_sales: DataFrame | None = None,
) -> Delivery:
    """Parse the rows once into scratch files, so that later steps read only what they need.

    Loadable rows that match ``known_sales`` on all of its columns are classified as known instead
    of as orders. ``known_sales`` must not contain duplicates.
    """
    rows = with_outcome(rows.select(*RETAINED_COLUMNS, *extra_columns))
    if known_sales is not None:
        flagged_df = known_sales.withColumn("is_known", F.lit(True))
        outcome = F.expr(f"IF(is_known AND outcome = '{LOADED}', '{KNOWN}', outcome)")
        rows = join_alike(rows, flagged_df, known_sales.columns, "left")
        rows = rows.withColumn("outcome", outcome).drop("is_known")
    partitions = number_rows_by_group(rows, "outcome")
    return Delivery(
        partitions[INCOMPLETE],
        partitions[UNDATED],
        partitions[LOADED],
        partitions[KNOWN],
    )


def quarantine_rows(
    quarantine: Store, table: Table, invalid: Numbering, load: str
) -> None:
    """Log the invalid row count and quarantine the rows, skipping the write if there are none."""
    log.info("load %s: %d rows for %s", load, invalid.count, table.name)
    if invalid.count:
        annotated_df = invalid.rows.withColumn(
            "missing", null_column_names(RETAINED_COLUMNS)
        )
        quarantine.append(table, annotated_df, load)


def validate_completeness(
    rows: DataFrame, quarantine: Store, load: str
) -> CompletenessSplit:
    """Log and quarantine rows with missing values, and return the complete and incomplete rows."""
    rows = rows.select(*RETAINED_COLUMNS)
    incomplete = number_rows(incomplete_rows(rows))
    quarantine_rows(quarantine, INCOMPLETE_ROWS, incomplete, load)
    return CompletenessSplit(filter_complete_rows(rows), incomplete.rows)


def quarantine_invalid_rows(quarantine: Store, delivery: Delivery, load: str) -> None:
    """Write the delivery's incomplete and undated rows to their quarantine tables."""
    run_parallel(
        quarantine.spark,
        lambda: quarantine_rows(quarantine, INCOMPLETE_ROWS, delivery.incomplete, load),
        lambda: quarantine_rows(quarantine, UNDATED_ROWS, delivery.undated, load),
    )


def quarantine_new_invalid_rows(
    quarantine: Store, delivery: Delivery, load: str
) -> None:
    """Like ``quarantine_invalid_rows``, but skip rows already quarantined or since released.

    Duplicates within the delivery are preserved.
    """

    def quarantine_new_rows(table: Table, invalid: Numbering) -> None:
        history_tables = list(filter(quarantine.exists, (table, RELEASED_ROWS)))
        if history_tables and invalid.count:
            history_df = union_all(
                quarantine.read(tbl).select(*RETAINED_COLUMNS) for tbl in history_tables
            )
            incoming_df = invalid.rows.select(*RETAINED_COLUMNS).distinct()
            resent_df = join_alike(
                history_df, incoming_df, RETAINED_COLUMNS, "left_semi"
            ).distinct()
            invalid = number_rows(
                join_alike(invalid.rows, resent_df, RETAINED_COLUMNS, "left_anti")
            )
        quarantine_rows(quarantine, table, invalid, load)

    run_parallel(
        quarantine.spark,
        lambda: quarantine_new_rows(INCOMPLETE_ROWS, delivery.incomplete),
        lambda: quarantine_new_rows(UNDATED_ROWS, delivery.undated),
    )


def drop_resent(rows: DataFrame) -> DataFrame:
    """Drop duplicates of rows received earlier, using null-safe equality on all retained columns.

    Duplicates that share the earliest ``received_at`` are all kept, as they may be separate sales.
    """
    non_candidates_df, candidates_df = _split_resend_candidates(
        rows.select(*RETAINED_COLUMNS, "received_at")
    )
    resent_keys_df = materialize(_find_resent_keys(candidates_df, RETAINED_COLUMNS))
    earliest_df = join_alike(
        candidates_df,
        resent_keys_df,
        RETAINED_COLUMNS,
        "left_anti",
        "received_at > first_at",
    )
    return non_candidates_df.unionByName(earliest_df)


def _split_resend_candidates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with no duplicate received at another time and those that may have one.

    Only hashes are shuffled. Equal rows have equal hashes, so all duplicates end up in the same
    output. A hash collision only produces a false-positive candidate.
    """
    hashed_df = rows.withColumn("row_hash", F.xxhash64(*RETAINED_COLUMNS))
    resent_hashes_df = materialize(
        _find_resent_keys(hashed_df, ["row_hash"]).select("row_hash")
    )
    bloom_filter_df = materialize(
        build_filter(resent_hashes_df, "row_hash", _RESENT_FILTER_BLOCKS)
    )
    flagged_df = probe_filter(
        hashed_df, "row_hash", F.broadcast(bloom_filter_df), "is_suspect"
    )
    non_candidates_df = flagged_df.filter("NOT is_suspect").select(*rows.columns)
    return non_candidates_df, materialize(
        flagged_df.filter("is_suspect").select(*rows.columns)
    )


def _find_resent_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with multiple ``received_at`` values, with the earliest as ``first_at``."""
    return (
        rows.groupBy(*keys)
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        .filter("first_at < last_at")
    )
