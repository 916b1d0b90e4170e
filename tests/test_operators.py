import random
from datetime import date, datetime
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import (
    FORCE_SHUFFLE_CONF,
    make_dataframe,
    collect_sorted_rows,
    settings,
    make_till_row,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.days import filter_to_affected_days, split_at_days
from tillhouse.operators.frames import literal_rows
from tillhouse.operators.joins import subtract_rows
from tillhouse.operators.numbering import number_rows_by_group, number_rows
from tillhouse.operators.parallel import run_parallel
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.rules import filter_invalid_rows, filter_valid_rows
from tillhouse.schema import TILL_ROWS


def test_duplicate_rows_in_skewed_partitions_get_contiguous_ids(spark):
    df = (
        spark.range(0, 1000, 1, 10)
        .filter("id < 130 OR id >= 700")
        .selectExpr("'same' AS x")
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "7"}):
        numbering = number_rows(df)
    assert numbering.count == 430
    assert collect_sorted_rows(numbering.with_ids("id", 2**40), "id") == [
        (2**40 + n,) for n in range(430)
    ]


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_ordered_ids_do_not_depend_on_partitioning(spark, partitions):
    df = spark.range(500).selectExpr("-id AS value").repartition(partitions)
    with settings(
        spark, FORCE_SHUFFLE_CONF | {"spark.sql.shuffle.partitions": str(partitions)}
    ):
        numbered_df = number_rows(df, order_by=["value"]).with_ids("id")
    assert collect_sorted_rows(numbered_df) == [(n - 499, n) for n in range(500)]


def test_ids_are_stable_across_file_split_sizes(spark):
    numbered_df = number_rows(
        spark.range(0, 2000, 1, 4).select(F.rand().alias("x"))
    ).with_ids("id")
    before = collect_sorted_rows(numbered_df, "id", "x")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert collect_sorted_rows(numbered_df.filter("x > 0.5"), "id", "x") == [
            r for r in before if r[1] > 0.5
        ]


def test_groups_are_numbered_independently(spark):
    df = spark.range(0, 100, 1, 4).selectExpr(
        "99 - id AS n", "IF(n < 10, 'low', 'high') AS part"
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        groups = number_rows_by_group(df, "part", order_by=["n"])
    assert collect_sorted_rows(groups["low"].with_ids("id")) == [
        (n, n) for n in range(10)
    ]
    assert collect_sorted_rows(groups["high"].with_ids("id")) == [
        (n + 10, n) for n in range(90)
    ]
    assert groups["absent"].count == groups["absent"].with_ids("id").count() == 0


def test_running_totals_span_partitions_for_skewed_and_null_keys(spark):
    group_sizes = {"hot": 600, None: 150, "single": 1}
    rows = [
        (group, n, n % 7) for group, size in group_sizes.items() for n in range(size)
    ]
    source_df = literal_rows(spark, {"name": "string", "n": "int", "x": "int"}, rows)
    with settings(spark, FORCE_SHUFFLE_CONF):
        totals_df = with_running_totals(source_df, ["name"], ["n"], ["x"])
        result = collect_sorted_rows(
            totals_df, *source_df.columns, "running_x", "all_x"
        )

    expected = set()
    for group, size in group_sizes.items():
        running_totals = list(accumulate(n % 7 for n in range(size)))
        expected |= {
            (group, n, n % 7, total, running_totals[-1])
            for n, total in enumerate(running_totals)
        }
    assert set(result) == expected and len(result) == len(rows)
    assert (
        max(spark.read.parquet(file).count() for file in totals_df.inputFiles()) < 200
    )


def test_null_rule_result_is_treated_as_invalid(spark):
    df = literal_rows(
        spark, {"a": "int", "b": "int"}, [(1, 1), (1, 1), (0, 0), (None, 1)]
    )
    rules = {"first": F.col("a") > 0, "second": F.col("b") > 0}
    assert collect_sorted_rows(filter_valid_rows(df, rules)) == [(1, 1), (1, 1)]
    assert collect_sorted_rows(filter_invalid_rows(df, rules)) == [
        (0, 0, "first,second"),
        (None, 1, "first"),
    ]


def test_subtract_rows_is_null_safe_and_preserves_duplicates(spark):
    schema = {"a": "string", "b": "int"}
    df = literal_rows(spark, schema, [(None, 1), ("", 1)] * 2 + [("x", None), ("x", 0)])
    excluded_df = literal_rows(spark, schema, [(None, 1), ("x", None)])
    assert collect_sorted_rows(subtract_rows(df, excluded_df)) == [
        ("", 1),
        ("", 1),
        ("x", 0),
    ]


def test_batches_split_at_midnight_without_dropping_rows(spark):
    timestamps = [
        datetime(2019, 1, 31, 23, 59, 59),
        datetime(2019, 2, 1),
        datetime(2019, 3, 1),
        None,
    ]
    df = make_dataframe(
        spark, TILL_ROWS, [make_till_row(received_at=ts) for ts in timestamps]
    )
    batches = split_at_days(df, "received_at", [date(2019, 2, 1), date(2019, 3, 1)])
    assert [batch.count() for batch in batches] == [1, 1, 2]


@pytest.mark.parametrize("days", [0, 3, 6000])
def test_filter_to_affected_days_handles_any_number_of_days(spark, days):
    filtered_df = filter_to_affected_days(
        spark.range(20_000), spark.range(0, 3 * days, 3), "id"
    )
    assert collect_sorted_rows(filtered_df) == [(3 * day,) for day in range(days)]


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((199, n) for n in range(100, 199))]
    edges += [(200, 201), (201, 202), (202, 200), (202, 200), (300, 300)]
    components_df = connected_components(
        literal_rows(spark, {"node": "bigint", "other": "bigint"}, edges)
    )
    assert collect_sorted_rows(components_df) == [
        (n, n // 100 * 100) for n in range(203) if n % 100
    ]


def test_run_parallel_raises_after_remaining_steps_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
