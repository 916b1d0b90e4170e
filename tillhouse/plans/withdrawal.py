"""Roll back faulty till files that were loaded into the warehouse.

Stored rows do not record their source file. That lineage is unnecessary because rows with identical
values are interchangeable, so one matching stored row is deleted for each input row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_alike
from tillhouse.operators.parallel import map_parallel
from tillhouse.operators.ranking import with_running_totals
from tillhouse.plans import intake
from tillhouse.plans.deliveries import SALE_KEY, read_candidate_orders
from tillhouse.plans.dimensions import DIMENSIONS, Dimension
from tillhouse.plans.views import (
    ORDER_DETAIL_COLUMNS,
    denormalize_orders,
    read_with_lookup_names,
)
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schema import (
    FACT_ORDER,
    ID,
    INCOMPLETE_ROWS,
    ORDER,
    REJECTED_ORDER,
    TEXT,
    UNDATED_ROWS,
    Table,
)
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import Source, Store
from tillhouse.sources.till_files import fingerprint_delivery, read_with_source_files

WITHDRAWN_FILES = Table("log.withdrawn_file", {"source_file": TEXT})

_ORDERS_TO_DELETE = Table("log.leaving_order", {"order_id": ID})


def withdraw_files(warehouse: Warehouse, path: str) -> None:
    """Undo ``load_files`` for the files at ``path`` and delete their sales from the star schema.

    Parent rows referenced only by these files are also deleted; all other rows keep their ids.
    Files already withdrawn are skipped. The orders to delete are logged first and child rows are
    deleted before their parents, so an interrupted run is safe to retry.
    """
    quarantine = warehouse.quarantine
    store = warehouse.store
    star = warehouse.star
    spark = store.spark
    load_name = f"withdraw-{fingerprint_delivery(spark, path)}"
    with scratch_scope(spark):
        till_df = read_with_source_files(spark, path)
        till_df = materialize(
            till_df.join(quarantine.read(WITHDRAWN_FILES), "source_file", "left_anti")
        )
        if till_df.isEmpty():
            return
        quarantine.replace(
            _ORDERS_TO_DELETE,
            _find_matching_orders(store, intake.filter_loadable_rows(till_df)),
            load_name,
        )
        for target_store, table in (
            (star, FACT_ORDER),
            (star, REJECTED_ORDER),
            (store, ORDER),
        ):
            _delete_if_exists(
                target_store, table, quarantine.read(_ORDERS_TO_DELETE), load_name
            )

        quarantine_filters = {
            INCOMPLETE_ROWS: intake.incomplete_rows,
            UNDATED_ROWS: intake.undated_rows,
        }
        for table in filter(quarantine.exists, quarantine_filters):
            to_delete_df = table.conform(quarantine_filters[table](till_df))
            quarantine.replace(
                table, quarantine.read(table).exceptAll(to_delete_df), load_name
            )

        complete_df = intake.filter_complete_rows(till_df)
        map_parallel(
            spark,
            lambda dimension: _delete_unused_parents(
                warehouse, dimension, complete_df, load_name
            ),
            DIMENSIONS,
        )
        quarantine.append(
            WITHDRAWN_FILES, till_df.select("source_file").distinct(), load_name
        )


def _find_matching_orders(store: Source, sales_df: DataFrame) -> DataFrame:
    """Match each sale to one stored order with identical values, preferring the highest ids."""
    sale_counts_df = sales_df.groupBy(*ORDER_DETAIL_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    candidates_df = read_candidate_orders(store, sales_df).join(
        sales_df.select(*SALE_KEY).distinct(), SALE_KEY
    )
    matched_df = join_alike(
        denormalize_orders(store, candidates_df), sale_counts_df, ORDER_DETAIL_COLUMNS
    )
    matched_df = matched_df.select(
        ORDER.id, *ORDER_DETAIL_COLUMNS, "copies", F.lit(1).alias("orders")
    )
    ranked_df = with_running_totals(
        matched_df, ORDER_DETAIL_COLUMNS, [F.desc(ORDER.id)], ["orders"]
    )
    return ranked_df.filter("running_orders <= copies")


def _delete_unused_parents(
    warehouse: Warehouse, dimension: Dimension, withdrawn_df: DataFrame, load_name: str
) -> None:
    """Delete one dimension's parent rows, then lookup rows, left unreferenced by the withdrawal."""
    store = warehouse.store
    star = warehouse.star
    parent = dimension.source

    def filter_unreferenced(
        candidates_df: DataFrame, referencing_df: DataFrame, *join_keys: str
    ) -> DataFrame:
        return candidates_df.join(
            referencing_df.select(*join_keys).distinct(), list(join_keys), "left_anti"
        )

    def read_matching_rows(table: Table) -> DataFrame:
        join_keys = list(table.natural_key)
        return read_with_lookup_names(store, table).join(
            withdrawn_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )

    unreferenced_df = filter_unreferenced(
        read_matching_rows(parent), store.read(ORDER), parent.id
    )
    undated_df = warehouse.quarantine.read(UNDATED_ROWS)
    unreferenced_df = materialize(
        filter_unreferenced(unreferenced_df, undated_df, *parent.natural_key)
    )
    members_df = star.read(dimension.table).join(
        unreferenced_df, parent.id, "left_semi"
    )
    _delete_if_exists(star, dimension.table, members_df, load_name)
    if dimension.rejects:
        _delete_if_exists(star, dimension.rejects, unreferenced_df, load_name)
    _delete_if_exists(store, parent, unreferenced_df, load_name)
    for lookup in parent.parents:
        _delete_if_exists(
            store,
            lookup,
            filter_unreferenced(
                read_matching_rows(lookup), store.read(parent), lookup.id
            ),
            load_name,
        )


def _delete_if_exists(
    store: Store, table: Table, keys_df: DataFrame, load_name: str
) -> None:
    if store.exists(table):
        store.delete(table, keys_df, load_name)
