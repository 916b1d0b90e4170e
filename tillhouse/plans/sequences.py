"""Id sequences that track the next available id of each normalised table.

Loads reserve their ids here before writing any rows, so the stored sequences never lag behind the
tables and no load has to scan the orders for their maximum id.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import literal_rows, stack_rows, union_all
from tillhouse.schema import ID, NORMALIZED_TABLES, TEXT, Table
from tillhouse.sources.store import Source, Store

KEY_SEQUENCES = Table(
    "nds.key_sequence",
    {"table_name": TEXT, "load": TEXT, "first_id": ID, "next_id": ID},
    key=("table_name",),
)


class Reservation(NamedTuple):
    """A table's latest reservation: ``load`` owns the id range ``[first_id, next_id)``."""

    load: str | None
    first_id: int
    next_id: int


def compute_id_stats(
    store: Source, tables: Sequence[Table] = NORMALIZED_TABLES
) -> DataFrame:
    """Return each table's ``row_count``, ``max_id`` and the ``next_id`` that is safe to assign.

    ``next_id`` also exceeds every foreign key referencing the table, so an orphaned child row never
    matches a new row. Each table involved is scanned once.
    """
    stats_dfs = []
    for table in NORMALIZED_TABLES:
        id_columns = {table.id: table, **table.references}
        agg_exprs = [
            (f"'{id_table.flat_name}'", id_table is table, "count(*)", f"max({column})")
            for column, id_table in id_columns.items()
            if id_table in tables
        ]
        if agg_exprs:
            columns = ["table_name", "own", "size", "largest"]
            stats_dfs.append(stack_rows(store.read(table), columns, agg_exprs))
    return (
        union_all(stats_dfs)
        .groupBy("table_name")
        .agg(
            F.expr("max(size) FILTER (WHERE own) AS row_count"),
            F.expr("max(largest) FILTER (WHERE own) AS max_id"),
            F.expr("coalesce(max(largest) + 1, 0) AS next_id"),
        )
    )


def advance_sequences(store: Store) -> DataFrame:
    """Advance the sequences past all ids in use, and return the ``compute_id_stats`` result.

    Run this after any external process has inserted rows.
    """
    stats_df = compute_id_stats(store)
    rows = stats_df.collect()
    stored_next_ids = {
        name: reservation.next_id
        for name, reservation in read_reservations(store).items()
    }
    next_ids = {
        row.table_name: max(
            row.next_id, stored_next_ids.get(row.table_name, row.next_id)
        )
        for row in rows
    }
    _save_sequences(
        store,
        {
            name: Reservation(None, next_id, next_id)
            for name, next_id in next_ids.items()
        },
    )
    return literal_rows(store.spark, dict(stats_df.dtypes), rows)


def read_reservations(store: Source) -> dict[str, Reservation]:
    """Return the stored sequences, keyed by each table's flat name."""
    if not store.exists(KEY_SEQUENCES):
        return {}
    return {
        name: Reservation(*fields)
        for name, *fields in store.read(KEY_SEQUENCES).collect()
    }


def get_current_sequences(
    store: Source, tables: Sequence[Table]
) -> dict[str, Reservation]:
    """Return the stored sequences, computing one from the data for any given table without one."""
    sequences = read_reservations(store)
    untracked_tables = [table for table in tables if table.flat_name not in sequences]
    next_ids = dict.fromkeys((table.flat_name for table in untracked_tables), 0)
    if untracked_tables and any(store.exists(table) for table in NORMALIZED_TABLES):
        next_ids = dict(
            compute_id_stats(store, untracked_tables)
            .select("table_name", "next_id")
            .collect()
        )
    return sequences | {
        name: Reservation(None, next_id, next_id) for name, next_id in next_ids.items()
    }


def reserve_ids(
    store: Store,
    sequences: Mapping[str, Reservation],
    counts: Mapping[Table, int],
    load: str,
) -> dict[Table, int]:
    """Reserve the requested number of ids per table, and return the first id of each range.

    A restarted load reuses its earlier reservation, so an interruption leaves no id gaps.
    """
    reservations = dict(sequences)
    for table, count in counts.items():
        latest = sequences[table.flat_name]
        first_id = latest.first_id if latest.load == load else latest.next_id
        next_id = max(latest.next_id, first_id + count)
        reservations[table.flat_name] = Reservation(load, first_id, next_id)
    if reservations != sequences:
        _save_sequences(store, reservations)
    return {table: reservations[table.flat_name].first_id for table in counts}


def _save_sequences(store: Store, sequences: Mapping[str, Reservation]) -> None:
    rows = [(name, *reservation) for name, reservation in sequences.items()]
    store.replace(KEY_SEQUENCES, literal_rows(store.spark, KEY_SEQUENCES.types, rows))
