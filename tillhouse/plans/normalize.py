"""First pipeline stage: load till rows into the nine tables of the normalised store."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.operators.parallel import run_parallel
from tillhouse.plans.intake import Delivery, quarantine_invalid_rows, stage_delivery
from tillhouse.plans.keying import assign_order_keys
from tillhouse.schema import ORDER
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.store import Store
from tillhouse.sources.till_files import (
    fingerprint_delivery,
    read_till_files,
    reporting_unreadable,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """A load's row counts by outcome. All counts are 0 if the load had already finished.

    ``known_sales`` counts sales skipped because their invoice and time are already stored. A repair
    also reports ``differing_sales``, the subset whose other values differ from the stored ones.
    """

    load: str
    incomplete_rows: int = 0
    undated_rows: int = 0
    new_orders: int = 0
    known_sales: int = 0
    differing_sales: int = 0

    @classmethod
    def of(cls, load: str, delivery: Delivery, new_orders: int) -> LoadReport:
        quarantined_counts = delivery.incomplete.count, delivery.undated.count
        return cls(load, *quarantined_counts, new_orders, delivery.known.count)


def load_files(
    path: str, store: Store, quarantine: Store, load: str | None = None
) -> LoadReport:
    """Load the till CSV files at ``path`` as ``load_rows`` does.

    The load name defaults to a fingerprint of the files, so reloading them is idempotent. The files
    are read in full before anything is written; if reading fails, ``InputError`` is raised.
    """
    df = read_till_files(store.spark, path)
    load = load or fingerprint_delivery(store.spark, path)
    if is_load_finished(store, load):
        return LoadReport(load)
    with scratch_scope(store.spark):
        with reporting_unreadable(path):
            delivery = stage_delivery(df)
        return _load_delivery(delivery, store, quarantine, load)


def load_rows(df: DataFrame, store: Store, quarantine: Store, load: str) -> LoadReport:
    """Load complete till rows with a valid timestamp as orders, and quarantine the rest.

    Parent tables are populated from all complete rows, even those without a valid timestamp. This
    stage applies no business rules and does not deduplicate. Orders are written last and commit
    the load: until then, a rerun under the same name writes only what is missing.
    """
    if is_load_finished(store, load):
        return LoadReport(load)
    with scratch_scope(store.spark):
        return _load_delivery(stage_delivery(df), store, quarantine, load)


def start_load(df: DataFrame, store: Store, quarantine: Store, load: str) -> None:
    """Write everything except the orders; call ``load_rows`` with the same load name to finish.

    This allows new branches and products to be reviewed before any sale references them.
    """
    with scratch_scope(store.spark):
        _write_all_but_orders(stage_delivery(df), store, quarantine, load)


def is_load_finished(store: Store, load: str) -> bool:
    finished = store.has_load(ORDER, load)
    if finished:
        log.info("load %s has finished before", load)
    return finished


def _load_delivery(
    delivery: Delivery, store: Store, quarantine: Store, load: str
) -> LoadReport:
    store.append(ORDER, _write_all_but_orders(delivery, store, quarantine, load), load)
    return LoadReport.of(load, delivery, delivery.orders.count)


def _write_all_but_orders(
    delivery: Delivery, store: Store, quarantine: Store, load: str
) -> DataFrame:
    """Write the quarantine and parent tables, and return the orders with their ids assigned."""
    _, orders = run_parallel(
        store.spark,
        lambda: quarantine_invalid_rows(quarantine, delivery, load),
        lambda: assign_order_keys(
            store, delivery.orders, load, parent_rows=delivery.complete
        ),
    )
    return orders
