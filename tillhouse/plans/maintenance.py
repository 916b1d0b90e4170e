"""Maintenance jobs that change stored keys and rows while preserving referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import stack_rows, union_all
from tillhouse.operators.joins import join_alike
from tillhouse.operators.parallel import map_parallel
from tillhouse.schema import FACT_ORDER, ORDER, PRODUCT, REJECTED_ORDER, Table
from tillhouse.sources.folders import FolderStore
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Source, Store


def find_duplicate_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return rows that duplicate a row with a lower id, with the lowest id as ``kept_id``."""
    duplicate_groups = (
        df.groupBy(*table.value_columns)
        .agg(F.min(table.id).alias("kept_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    has_higher_id = f"{table.id} > kept_id"
    return join_alike(
        df, materialize(duplicate_groups), table.value_columns, also=has_higher_id
    )


def remove_double_loads(store: Store, star: Store) -> DataFrame:
    """Deduplicate sales stored under several order ids, and return the deleted orders.

    Duplicates are deleted from the star schema first, so that a rerun after an interruption can
    still identify them in the normalised store.
    """
    duplicates = materialize(find_duplicate_rows(store.read(ORDER), ORDER))
    if not duplicates.isEmpty():
        for table in filter(star.exists, (FACT_ORDER, REJECTED_ORDER)):
            star.delete(table, duplicates)
        store.delete(ORDER, duplicates)
    return duplicates.withColumnRenamed("kept_id", "kept_order_id")


def merge_duplicate_products(store: FolderStore) -> DataFrame:
    """Deduplicate products, keeping the lowest id, and return the remapped orders.

    Orders are updated first, so none is orphaned even if the job is interrupted.
    """
    orders = store.read(ORDER)
    products = store.read(PRODUCT)
    duplicates = find_duplicate_rows(products, PRODUCT).select("product_id", "kept_id")
    id_map = materialize(duplicates.toDF("old_product_id", "new_product_id"))
    matches_old_id = F.expr("product_id = old_product_id")
    if not id_map.isEmpty():
        product_id = F.coalesce("new_product_id", "product_id")
        updated_orders = orders.join(id_map, matches_old_id, "left").withColumn(
            "product_id", product_id
        )
        store.replace(ORDER, updated_orders)
        store.replace(PRODUCT, products.join(id_map, matches_old_id, "left_anti"))
    return orders.join(id_map, matches_old_id).select(
        "order_id", "old_product_id", "new_product_id"
    )


def count_orders_by_parent(store: Source) -> DataFrame:
    """Compute ``order_count`` for every branch, customer, product and payment type in one pass."""
    foreign_keys = [
        (f"'{parent.flat_name}'", column) for column, parent in ORDER.references.items()
    ]
    counts = (
        stack_rows(store.read(ORDER), ["table_name", "id"], foreign_keys)
        .groupBy("table_name", "id")
        .agg(F.count("*").alias("order_count"))
    )
    parents = union_all(
        store.read(parent).selectExpr(
            f"'{parent.flat_name}' AS table_name", f"{parent.id} AS id"
        )
        for parent in ORDER.parents
    )
    return parents.join(counts, ["table_name", "id"], "left").fillna({"order_count": 0})


def purge_unused_parents(store: FolderStore) -> DataFrame:
    """Delete parent rows that no order references, and return the ``action`` taken on each row."""
    action = F.expr("IF(order_count = 0, 'deleted', 'restricted')")
    usage = materialize(count_orders_by_parent(store).withColumn("action", action))

    def purge(table: Table) -> None:
        unused = usage.filter(f"table_name = '{table.flat_name}' AND order_count = 0")
        unused_ids = unused.selectExpr(f"id AS {table.id}")
        store.replace(table, store.read(table).join(unused_ids, table.id, "left_anti"))

    map_parallel(store.spark, purge, ORDER.parents)
    return usage
