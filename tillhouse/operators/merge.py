"""Incremental upserts into keyed tables. Cost scales with batch size rather than table size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.days import filter_to_affected_days
from tillhouse.operators.joins import join_alike
from tillhouse.schema import Table
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import Store


def define_merge_table(
    name: str, column_types: Mapping[str, str], key: Sequence[str]
) -> Table:
    """Define a ``merge_batch`` target with ``date_key`` as its leading key and file sort column."""
    return Table(
        name,
        {"date_key": "int", **column_types},
        key=("date_key", *key),
        sort_by=("date_key",),
    )


def merge_batch(
    store: Store,
    table: Table,
    batch_df: DataFrame,
    combine_fn: Callable[[DataFrame], DataFrame],
    load: str,
) -> None:
    """Merge a batch into the table, writing only the batch's keys. Idempotent per load name.

    ``batch_df`` must have the table's columns. ``combine_fn`` aggregates such rows to one per key
    and must be commutative and associative.
    """
    if store.has_load(table, load):
        return
    if not store.exists(table):
        store.append(table, combine_fn(batch_df), load)
        return
    with scratch_scope(store.spark):
        updates_df = materialize(combine_fn(batch_df))
        candidates_df = filter_to_affected_days(
            store.read(table), updates_df, "date_key"
        )
        matched_df = join_alike(
            candidates_df, updates_df.select(*table.key), table.key, "left_semi"
        )
        store.upsert(table, combine_fn(matched_df.unionByName(updates_df)), load)
