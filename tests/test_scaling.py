"""Test the optimizations that let jobs scale: predicate pushdown, pruning, and skew handling."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    FORCE_SHUFFLE_CONF,
    make_dataframe,
    order,
    get_query_plan,
    settings,
    shuffled_rows,
    make_till_row,
    watching_writes,
)
from tillhouse.catalog import QUERIES
from tillhouse.operators.joins import join_alike
from tillhouse.operators.numbering import number_rows
from tillhouse.periods import CLOSING_DATE
from tillhouse.plans.deliveries import append_new_sales, read_candidate_orders
from tillhouse.plans.dimensions import PRODUCTS
from tillhouse.plans.facts import derive_dimension_members, resolve_orders, valid_sales
from tillhouse.plans.intake import filter_loadable_rows
from tillhouse.plans.keying import assign_order_keys
from tillhouse.schema import DIM_PRODUCT, ORDER, PRODUCT, TILL_ROWS
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.sessions import current_sessions, update_sessions

ROWS = 60_000

# Lower the AQE size thresholds so a partition with a third of the rows counts as skewed.
SKEW_CONF = FORCE_SHUFFLE_CONF | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "3k"}


@pytest.fixture(scope="module")
def hot_orders(spark):
    """Return skewed orders where one product accounts for a third of the rows."""
    return materialize(
        spark.range(0, ROWS, 1, 8).selectExpr(
            "xxhash64(id) AS order_id",
            "IF(id % 3 = 0, 0, id % 1000) AS product_id",
            "1 AS quantity",
            "0.5 AS tax",
            "timestamp_seconds(id) AS dt",
        )
    )


def max_partition_rows(df) -> int:
    partition_ids = df.select(
        F.spark_partition_id().alias("task"), "order_id"
    ).toArrow()["task"]
    assert len(partition_ids) == ROWS
    return max(partition_ids.value_counts().field("counts").to_pylist())


def test_resolve_orders_splits_skewed_product_across_partitions(
    spark, store, hot_orders
):
    store.append(
        PRODUCT,
        make_dataframe(spark, PRODUCT, [(n, 0, Decimal(10)) for n in range(1000)]),
    )
    members = {PRODUCTS: derive_dimension_members(store)[PRODUCTS]}
    with settings(spark, SKEW_CONF):
        assert max_partition_rows(resolve_orders(hot_orders, members)) < ROWS / 4


def test_assign_order_keys_splits_skewed_product_across_partitions(
    spark, store, hot_orders
):
    default_columns = {
        name: F.lit(value)
        for name, value in make_till_row().items()
        if name != "received_at"
    }
    price = F.col("product_id").cast("decimal(20,2)")
    numbering = number_rows(
        hot_orders.withColumns(default_columns | {"unitprice": price}).drop(
            "product_id"
        )
    )
    with settings(spark, SKEW_CONF | LOW_BROADCAST_THRESHOLD_CONF):
        assert (
            max_partition_rows(assign_order_keys(store, numbering, "load")) < ROWS / 4
        )


def test_delivery_with_outlier_dates_scans_only_affected_days(spark, awkward_store):
    days = ("1/1/2000", "1/5/2019", "1/6/2019", "3/1/2091")
    sales_df = filter_loadable_rows(
        make_dataframe(spark, TILL_ROWS, [make_till_row(sale_date=day) for day in days])
    )
    plan = get_query_plan(read_candidate_orders(awkward_store, sales_df)).splitlines()
    (pushed_filters,) = (line for line in plan if line.startswith("PushedFilters"))
    assert (
        pushed_filters.count("And(GreaterThanOrEqual(dt,")
        == pushed_filters.count("LessThan(dt,")
        == 3
    )


def test_small_delivery_is_staged_once_without_shuffling_stored_products(
    spark, awkward_store
):
    products_df = (
        spark.range(100, ROWS).selectExpr("id", "0", "id").toDF(*PRODUCT.columns)
    )
    awkward_store.append(PRODUCT, products_df)
    delivery_df = make_dataframe(
        spark, TILL_ROWS, [make_till_row(invoice="new"), make_till_row(tax=None)]
    )
    with watching_writes(lambda df: (df.columns, shuffled_rows(df))) as writes:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
            assert (
                append_new_sales(
                    delivery_df, awkward_store, awkward_store, "load"
                ).new_orders
                == 1
            )
    assert sum({"sale_date", "dt"} <= set(columns) for columns, _ in writes) == 1
    assert sum(shuffled_count for _, shuffled_count in writes) < 1000


def test_small_batch_does_not_shuffle_stored_sessions(spark, store):
    hourly_dt_expr = "timestamp_seconds(id * 3600) AS dt"
    update_sessions(
        store,
        spark.range(ROWS).selectExpr("0L branch_id", hourly_dt_expr, "1 quantity"),
        "old",
    )
    late_df = make_dataframe(spark, ORDER, [order(0, dt=datetime(1971, 1, 1, 0, 30))])
    with watching_writes(shuffled_rows) as shuffled_counts:
        update_sessions(store, late_df, "late")
    assert sum(shuffled_counts) < 20 and current_sessions(store).count() == ROWS - 1


def test_join_to_own_aggregate_splits_skewed_key_across_partitions(spark, hot_orders):
    totals_df = hot_orders.groupBy("product_id").count().filter("count > 0")
    with settings(spark, SKEW_CONF):
        assert (
            max_partition_rows(join_alike(hot_orders, totals_df, ["product_id"]))
            < ROWS / 4
        )


def test_broadcast_join_depends_only_on_size_threshold(spark, awkward_store):
    assert "BroadcastHashJoin" in get_query_plan(
        valid_sales(awkward_store, CLOSING_DATE)
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert "Broadcast" not in get_query_plan(
            valid_sales(awkward_store, CLOSING_DATE)
        )


def test_validation_predicates_are_pushed_down_to_file_scans(spark, awkward_data):
    plan = get_query_plan(QUERIES["payment_mix"](spark, awkward_data))
    for predicate in (
        "GreaterThan(quantity,0)",
        "LessThanOrEqual(dt,",
        "GreaterThan(unitprice,0",
    ):
        assert predicate in plan


def test_report_prunes_unused_columns(spark, awkward_data):
    plan = get_query_plan(QUERIES["unusual_branch_days"](spark, awkward_data))
    assert "ReadSchema: struct<branch_id:bigint,dt:timestamp>" in plan


def test_audit_sample_applies_partial_limit_before_shuffle(spark, awkward_data):
    assert "50, Partial" in get_query_plan(
        QUERIES["sample_orders_for_audit"](spark, awkward_data)
    )
