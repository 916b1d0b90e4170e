"""Test reconciliation of a delivery against stored orders. All sales data is synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations_with_replacement, product

from tests.support import (
    FORCE_SHUFFLE_CONF,
    make_dataframe,
    order,
    collect_sorted_rows,
    settings,
    shuffled_rows,
    make_till_row,
    watching_writes,
)
from tillhouse.audits.delivery import reconcile_sales
from tillhouse.schema import ORDER, TILL_ROWS


def test_rows_are_shuffled_once_and_skewed_key_is_preaggregated(spark):
    rows = [make_till_row(invoice=str(i)) for i in range(1000)]
    rows += [make_till_row(invoice="999", quantity=i) for i in range(1000)]
    orders = [order(i, invoice=str(i)) for i in range(500, 1500)]
    with watching_writes(shuffled_rows) as shuffled_counts:
        result_df = reconcile_sales(
            make_dataframe(spark, TILL_ROWS, rows), make_dataframe(spark, ORDER, orders)
        )
    assert sum(shuffled_counts) + shuffled_rows(result_df) < 2100
    assert collect_sorted_rows(result_df) == [(20190105, 500, 500, 499, 1)]


def test_sales_match_if_and_only_if_version_sets_are_equal(spark):
    versions = [
        (None, Decimal(1)),
        (1, None),
        (1, Decimal(11)),
        (11, Decimal(1)),
        (None, None),
    ]
    version_combos = [
        combo
        for size in range(4)
        for combo in combinations_with_replacement(versions, size)
    ]
    rows, orders, expected = [], [], []
    for i, (delivered, stored) in enumerate(
        filter(any, product(version_combos, version_combos))
    ):
        dt = datetime(2019, 1, 1, 13, 8) + timedelta(days=i)
        rows += [
            make_till_row(sale_date=f"{dt:%m/%d/%Y}", quantity=n, tax=tax)
            for n, tax in delivered
        ]
        orders += [order(i, dt=dt, quantity=n, tax=tax) for n, tax in stored]
        outcomes = [not stored, not delivered, set(delivered) == set(stored)]
        expected.append((int(f"{dt:%Y%m%d}"), *outcomes, not any(outcomes)))

    with settings(spark, FORCE_SHUFFLE_CONF):
        result_df = reconcile_sales(
            make_dataframe(spark, TILL_ROWS, rows), make_dataframe(spark, ORDER, orders)
        )
        assert collect_sorted_rows(result_df) == expected


def test_sales_missing_invoice_or_timestamp_are_counted_only_if_stored(spark):
    rows = [
        make_till_row(invoice=None),
        make_till_row(sale_time="9:08"),
        make_till_row(invoice=""),
    ]
    orders = [order(1, invoice=None), order(1, invoice=None), order(2, dt=None)]
    result_df = reconcile_sales(
        make_dataframe(spark, TILL_ROWS, rows), make_dataframe(spark, ORDER, orders)
    )
    assert collect_sorted_rows(result_df) == [
        (20190105, 1, 1, 0, 0),
        (None, 0, 1, 0, 0),
    ]
