"""Check that approximate results match exact results within their stated error bounds."""

import math

from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    settings,
)
from tillhouse.definitions import build_sql_definition
from tillhouse.estimates import queries, summaries
from tillhouse.operators.bloom import build_filter, probe_filter
from tillhouse.schema import ORDER


def test_distinct_counts(spark, any_data):
    exact = run_sql(
        any_data,
        """SELECT branch_id, strftime(dt, '%Y%m')::INTEGER AS month, count(*) AS order_count,
                  count(DISTINCT invoice) AS invoices, count(DISTINCT product_id) AS products
           FROM nds_order GROUP BY ROLLUP (branch_id, month)""",
    )
    estimated = collect_sorted_rows(queries.approx_distinct_counts(spark, any_data))
    for estimated_row, exact_row in zip(
        estimated, collect_sorted_rows(exact), strict=True
    ):
        assert estimated_row[:3] == exact_row[:3]
        assert all(
            abs(a - b) <= max(2, 0.05 * b)
            for a, b in zip(estimated_row[3:], exact_row[3:])
        )


def test_duplicate_orders_do_not_change_distinct_estimates(awkward_store, store):
    summaries.add_distinct_sketches(store, awkward_store.read(ORDER), "first")
    before = collect_sorted_rows(summaries.estimate_distinct_counts(store))
    summaries.add_distinct_sketches(store, awkward_store.read(ORDER), "second")
    after = collect_sorted_rows(summaries.estimate_distinct_counts(store))
    assert after == [
        (branch, month, 2 * order_count, *rest)
        for branch, month, order_count, *rest in before
    ]


def test_quantile_rank_error_is_within_half_a_percent(spark, any_data):
    totals_sql = f"""SELECT productline_id, list(total ORDER BY total)
                   FROM ({build_sql_definition("valid_sales")}) GROUP BY productline_id"""
    totals = dict(collect_sorted_rows(run_sql(any_data, totals_sql)))
    estimates = collect_sorted_rows(queries.approx_total_quantiles(spark, any_data))

    assert len(estimates) == 6 * len(totals)
    assert estimates == sorted(estimates, key=lambda row: (row[0], row[3]))
    for product_line, percentile, n, estimate in estimates:
        assert n == len(totals[product_line])
        min_rank = max(1, math.floor(n * (percentile - 0.5) / 100))
        max_rank = min(n, math.ceil(n * (percentile + 0.5) / 100) + 1)
        assert (
            float(totals[product_line][min_rank - 1])
            <= estimate
            <= float(totals[product_line][max_rank - 1])
        )


def assert_frequent_products(estimates, exact_counts: dict) -> None:
    n = sum(exact_counts.values())
    products = {product for product, _, _ in estimates}
    assert products >= {
        product for product, count in exact_counts.items() if count >= 0.005 * n
    }
    for product, estimate, total_orders in estimates:
        assert total_orders == n and exact_counts[product] >= 0.004 * n
        assert abs(estimate - exact_counts[product]) <= 0.001 * n


def test_frequent_products(spark, any_data):
    exact_counts = run_sql(
        any_data, "SELECT product_id, count(*) FROM nds_order GROUP BY product_id"
    )
    estimates = collect_sorted_rows(queries.approx_top_products(spark, any_data))
    assert_frequent_products(estimates, dict(collect_sorted_rows(exact_counts)))


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id < 1500 THEN -1 WHEN id < 2699 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END"
    orders_df = spark.range(0, 300_000, 1, 4).selectExpr(
        f"{product_expr} AS product_id"
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        estimates = collect_sorted_rows(summaries.estimate_frequent_products(orders_df))
    assert [product for product, _, _ in estimates] == [-3, -1]
    assert_frequent_products(
        estimates, dict(collect_sorted_rows(orders_df.groupBy("product_id").count()))
    )


def test_known_invoice_check_has_no_false_negatives(spark, any_data):
    exact = run_sql(
        any_data,
        """SELECT invoice, count(*) AS row_count,
                  invoice IN (SELECT invoice FROM nds_order) AS is_stored
           FROM till_rows WHERE invoice IS NOT NULL GROUP BY invoice""",
    )
    estimated = queries.approx_known_invoices(spark, any_data).toArrow()
    assert_same_rows(estimated, exact.drop_columns("is_stored"))

    membership = [
        (expected[2], actual[2])
        for expected, actual in zip(
            collect_sorted_rows(exact), collect_sorted_rows(estimated)
        )
    ]
    new_invoice_flags = [
        maybe_stored for is_stored, maybe_stored in membership if not is_stored
    ]
    assert all(maybe_stored for is_stored, maybe_stored in membership if is_stored)
    assert sum(new_invoice_flags) <= max(10, 0.01 * len(new_invoice_flags))


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    values_df = spark.range(200_000).selectExpr(
        "string(id) AS text", "id < 100000 AS is_stored"
    )
    blocks_df = build_filter(values_df.filter("is_stored"), "text")
    probed_df = probe_filter(values_df, "text", blocks_df, "maybe")
    positive_counts_df = probed_df.filter("maybe").groupBy("is_stored").count()
    counts = dict(collect_sorted_rows(positive_counts_df))
    assert counts[True] == 100_000 and counts.get(False, 0) < 300
    assert blocks_df.count() * 256 < 22 * 100_000
