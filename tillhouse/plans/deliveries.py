"""Incremental loads of deliveries that may contain previously loaded sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.days import filter_to_affected_days
from tillhouse.operators.numbering import Numbering, number_rows_by_group
from tillhouse.operators.parallel import run_parallel
from tillhouse.operators.ranking import first_per_group
from tillhouse.plans.intake import (
    quarantine_new_invalid_rows,
    stage_delivery,
    with_sale_time,
)
from tillhouse.plans.keying import assign_order_keys
from tillhouse.plans.normalize import LoadReport, is_load_finished
from tillhouse.plans.views import ORDER_DETAIL_COLUMNS
from tillhouse.schema import AMOUNT, ID, ORDER, TEXT, Table
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import Source, Store

# Invoice numbers are reused, so a sale's natural key also includes its timestamp.
SALE_KEY = ["invoice", "dt"]

# Sorting by these columns in descending order selects the latest version of a sale.
VERSION_ORDER = ("received_at", "quantity", "tax")

ORDER_CORRECTIONS = Table(
    "log.order_correction",
    {
        "order_id": ID,
        "load": TEXT,
        "old_quantity": "int",
        "old_tax": AMOUNT,
        "quantity": "int",
        "tax": AMOUNT,
    },
    key=("order_id", "load"),
)


def append_new_sales(
    raw_df: DataFrame, store: Store, quarantine: Store, load: str
) -> LoadReport:
    """Append new sales as orders, leaving existing rows and ids unchanged.

    Existing values keep their ids, and new ones continue the key sequences. Previously loaded sales
    and previously quarantined rows are skipped, so reloading a delivery is idempotent, even under a
    different load name.
    """
    if is_load_finished(store, load):
        return LoadReport(load)
    with scratch_scope(store.spark):
        sale_dates_df = with_sale_time(
            raw_df.selectExpr("sale_date", "'00:00' AS sale_time")
        )
        existing_df = read_candidate_orders(store, sale_dates_df)
        delivery = stage_delivery(
            raw_df, known_sales=existing_df.select(*SALE_KEY).distinct()
        )
        _, new_orders_df = run_parallel(
            store.spark,
            lambda: quarantine_new_invalid_rows(quarantine, delivery, load),
            lambda: assign_order_keys(store, delivery.orders, load),
        )
        store.append(ORDER, new_orders_df, load)
    return LoadReport.of(load, delivery, delivery.orders.count)


def merge_corrections(
    raw_df: DataFrame, store: Store, quarantine: Store, load: str
) -> LoadReport:
    """Upsert deduplicated sales, updating the quantity and tax of existing orders.

    Corrected orders keep all their ids, and each change is recorded in ``ORDER_CORRECTIONS``. Only
    changed and new orders are written. New orders are written last and mark the load as finished.
    """
    if is_load_finished(store, load):
        return LoadReport(load)
    with scratch_scope(store.spark):
        delivery = stage_delivery(raw_df, ["received_at"])
        existing_df = read_candidate_orders(store, delivery.orders.rows)
        _, (resent_sales, new_sales) = run_parallel(
            store.spark,
            lambda: quarantine_new_invalid_rows(quarantine, delivery, load),
            lambda: _split_resent_and_new(existing_df, delivery.orders.rows),
        )
        updates_df, new_orders_df = run_parallel(
            store.spark,
            lambda: materialize(
                _build_corrected_orders(existing_df, resent_sales.rows)
            ),
            lambda: assign_order_keys(store, new_sales, load),
        )
        store.append(
            ORDER_CORRECTIONS, updates_df.withColumn("load", F.lit(load)), load
        )
        store.upsert(ORDER, updates_df, f"{load}.corrections")
        store.append(ORDER, new_orders_df, load)
    return LoadReport.of(load, delivery, new_sales.count)


def get_latest_versions(sales_df: DataFrame) -> DataFrame:
    """Return the latest version of each sale, using the remaining columns as tiebreakers."""
    tiebreakers = [
        name for name in ORDER_DETAIL_COLUMNS if name not in (*SALE_KEY, *VERSION_ORDER)
    ]
    order_by = [*map(F.desc, VERSION_ORDER), *tiebreakers]
    return first_per_group(sales_df, SALE_KEY, order_by).select(*ORDER_DETAIL_COLUMNS)


def read_candidate_orders(store: Source, sales_df: DataFrame) -> DataFrame:
    """Read only the orders whose dates could match the sales, to avoid joining the full history."""
    return filter_to_affected_days(store.read(ORDER), sales_df, "dt")


def _split_resent_and_new(
    existing_df: DataFrame, sales_df: DataFrame
) -> tuple[Numbering, Numbering]:
    """Split the latest sale versions into those that match an existing order and new ones."""
    existing_keys_df = (
        existing_df.select(*SALE_KEY).distinct().withColumn("kind", F.lit("resent"))
    )
    latest_df = (
        get_latest_versions(sales_df)
        .join(existing_keys_df, SALE_KEY, "left")
        .fillna({"kind": "unknown"})
    )
    partitions = number_rows_by_group(latest_df, "kind")
    return partitions["resent"], partitions["unknown"]


def _build_corrected_orders(existing_df: DataFrame, resent_df: DataFrame) -> DataFrame:
    """Return the orders changed by a resent sale, with their ``old_quantity`` and ``old_tax``."""
    return (
        existing_df.withColumnsRenamed({"quantity": "old_quantity", "tax": "old_tax"})
        .join(resent_df.select(*SALE_KEY, "quantity", "tax"), SALE_KEY)
        .filter("quantity != old_quantity OR tax != old_tax")
    )
