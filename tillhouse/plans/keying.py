"""Surrogate key assignment for till rows: reuse existing ids and generate ids for new values."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import InputError
from tillhouse.operators.frames import stack_rows, union_all
from tillhouse.operators.joins import join_alike
from tillhouse.operators.numbering import Numbering, number_rows_by_group
from tillhouse.operators.parallel import map_parallel, run_parallel
from tillhouse.plans.sequences import get_current_sequences, reserve_ids
from tillhouse.plans.views import read_with_lookup_names
from tillhouse.schema import ORDER, ORDER_JOIN_SEQUENCE, Table
from tillhouse.sources.scratch import ScratchTable, materialize
from tillhouse.sources.store import Source, Store


class _NaturalKeys(NamedTuple):
    """One table's distinct incoming natural keys, split into stored (with ``id``) and new."""

    stored: DataFrame | None
    new: Numbering


def add_parents(
    store: Store, df: DataFrame, tables: Sequence[Table], load: str
) -> None:
    """Insert new values from complete till rows into the given tables and their lookup tables."""
    _insert_new_values(store, df, tables, {}, load)


def assign_order_keys(
    store: Store, orders: Numbering, load: str, parent_rows: DataFrame | None = None
) -> DataFrame:
    """Convert till rows to the order table's schema, inserting any missing parent rows.

    Parents are taken from ``parent_rows`` if given, which must include the orders.
    """
    df = orders.rows if parent_rows is None else parent_rows
    id_maps, first_ids = _insert_new_values(
        store, df, ORDER_JOIN_SEQUENCE, {ORDER: orders.count}, load
    )
    orders_with_ids = orders.with_ids(ORDER.id, first_ids[ORDER])
    return ORDER.conform(_with_ids(orders_with_ids, ORDER_JOIN_SEQUENCE, id_maps))


def _insert_new_values(
    store: Store,
    df: DataFrame,
    tables: Sequence[Table],
    extra_id_counts: Mapping[Table, int],
    load: str,
) -> tuple[dict[Table, DataFrame], dict[Table, int]]:
    """Insert new values, lookups first. Return each table's key-to-id mapping and first new id."""
    table_keys, sequences = run_parallel(
        store.spark,
        lambda: _match_natural_keys(store, df, tables),
        lambda: get_current_sequences(
            store, [*_with_lookups(tables), *extra_id_counts]
        ),
    )
    tables_to_write = [table for table in table_keys if table_keys[table].new.count]
    if any(store.has_load(table, load) for table in tables_to_write):
        raise InputError(
            f"load {load} was started with other rows; give these a name of their own"
        )

    counts = {table: keys.new.count for table, keys in table_keys.items()} | dict(
        extra_id_counts
    )
    first_ids = reserve_ids(store, sequences, counts, load)
    new_rows = {
        table: keys.new.with_ids(table.id, first_ids[table])
        for table, keys in table_keys.items()
    }
    id_maps = dict(new_rows)
    for table, keys in table_keys.items():
        if keys.stored is not None:
            id_maps[table] = new_rows[table].unionByName(
                keys.stored.withColumnRenamed("id", table.id)
            )

    def append_new_rows(table: Table) -> None:
        store.append(table, _with_ids(new_rows[table], table.parents, id_maps), load)

    map_parallel(
        store.spark,
        append_new_rows,
        [table for table in tables_to_write if not table.parents],
    )
    map_parallel(
        store.spark,
        append_new_rows,
        [table for table in tables_to_write if table.parents],
    )
    return id_maps, first_ids


def _match_natural_keys(
    store: Source, df: DataFrame, tables: Sequence[Table]
) -> dict[Table, _NaturalKeys]:
    """Split the incoming natural keys of all tables and their lookups into stored and new keys.

    Each key is tagged with its table so that all tables share the same shuffles. Stored rows are
    probed with the incoming keys, so a small batch can be the broadcast side of the join. A key
    stored under several ids resolves to the lowest. Only new keys are sorted, which makes their
    ids deterministic.
    """
    all_tables = _with_lookups(tables)
    key_columns = [name for table in tables for name in table.natural_key]
    join_keys = ["owner", *key_columns]
    # Lookup tables have low cardinality even in combination, so they can share one scan.
    scan_groups = [[table] for table in tables if table.parents]
    scan_groups.append([table for table in tables if not table.parents])
    incoming = union_all(
        _extract_incoming_values(df, group) for group in scan_groups if group
    ).distinct()

    stored_keys = {}
    if existing_tables := list(filter(store.exists, all_tables)):
        incoming = materialize(incoming)
        stored = union_all(
            [
                incoming.limit(0),
                *(_read_stored_values(store, table) for table in existing_tables),
            ]
        )
        matched = (
            join_alike(stored, incoming, join_keys)
            .groupBy(*join_keys)
            .agg(F.min("id").alias("id"))
        )
        staged_matches = ScratchTable.write(matched, "owner")
        stored_keys = {
            owner: staged_matches.read(owner) for owner in staged_matches.parts()
        }
        incoming = join_alike(incoming, staged_matches.read(), join_keys, "left_anti")
    new_keys = number_rows_by_group(incoming, "owner", order_by=key_columns)
    return {
        table: _NaturalKeys(stored_keys.get(table.flat_name), new_keys[table.flat_name])
        for table in all_tables
    }


def _extract_incoming_values(df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Extract each table's natural keys, deriving a lookup's from its child's distinct keys."""
    key_columns = [name for table in tables for name in table.natural_key]
    projections = [
        (
            f"'{table.flat_name}'",
            *(name if name in table.natural_key else "NULL" for name in key_columns),
        )
        for table in _with_lookups(tables)
    ]
    return stack_rows(
        df.select(*key_columns).distinct(), ["owner", *key_columns], projections
    )


def _read_stored_values(store: Source, table: Table) -> DataFrame:
    owner_expr = f"'{table.flat_name}' AS owner"
    return read_with_lookup_names(store, table).selectExpr(
        owner_expr, *table.natural_key, f"{table.id} AS id"
    )


def _with_lookups(tables: Sequence[Table]) -> list[Table]:
    return [*tables, *(lookup for table in tables for lookup in table.parents)]


def _with_ids(
    df: DataFrame, tables: Sequence[Table], id_maps: Mapping[Table, DataFrame]
) -> DataFrame:
    for table in tables:
        join_keys = list(table.natural_key)
        df = df.join(id_maps[table].select(*join_keys, table.id), join_keys, "left")
    return df
