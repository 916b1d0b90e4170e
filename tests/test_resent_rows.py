"""Test deduplication of resent rows: shuffle volume and correctness under hash collisions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    FORCE_SHUFFLE_CONF,
    make_arrow_table,
    make_dataframe,
    collect_sorted_rows,
    settings,
    shuffled_rows,
    make_till_row,
    watching_writes,
)
from tillhouse.operators.bloom import build_filter, probe_filter
from tillhouse.plans import intake
from tillhouse.schema import RETAINED_COLUMNS, TILL_ROWS

# All sales data in this module is synthetic.
UNIQUE_ROWS = [make_till_row(invoice=str(i)) for i in range(1000)]
LATER = datetime(2019, 1, 6)


def test_full_rows_are_shuffled_only_for_duplicate_candidates(spark):
    def count_shuffled_full_rows(df) -> int:
        return shuffled_rows(df) if "invoice" in df.columns else 0

    input_df = make_dataframe(
        spark, TILL_ROWS, [*UNIQUE_ROWS, make_till_row(invoice="7", received_at=LATER)]
    )
    with settings(spark, FORCE_SHUFFLE_CONF), watching_writes(
        count_shuffled_full_rows
    ) as shuffled_counts:
        shuffled_counts.append(shuffled_rows(intake.drop_resent(input_df)))
    assert sum(shuffled_counts) < 50


@pytest.mark.parametrize(
    "filter_blocks", [1, 1000], ids=["overfull filter", "roomy filter"]
)
def test_drops_only_exact_duplicates_received_later(spark, monkeypatch, filter_blocks):
    monkeypatch.setattr(intake, "_RESENT_FILTER_BLOCKS", filter_blocks)
    # Spark's hash functions skip nulls, so these two rows collide.
    colliding_rows = [
        make_till_row(branch="X", city=None),
        make_till_row(branch=None, city="X", received_at=LATER),
    ]
    blank_gender_rows = [
        make_till_row(gender=None),
        make_till_row(gender="", received_at=LATER),
    ]
    null_row = make_till_row(**dict.fromkeys(RETAINED_COLUMNS))
    expected_rows = [
        *UNIQUE_ROWS,
        *colliding_rows,
        *blank_gender_rows,
        null_row,
        make_till_row(),
        make_till_row(),
        make_till_row(received_at=None),
    ]
    resent_rows = [
        row | {"received_at": LATER}
        for row in (*UNIQUE_ROWS[:500], null_row, null_row, make_till_row())
    ]

    result_df = intake.drop_resent(
        make_dataframe(spark, TILL_ROWS, resent_rows + expected_rows)
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        make_arrow_table(TILL_ROWS, expected_rows), *RETAINED_COLUMNS, "received_at"
    )


def test_size_capped_bloom_filter_has_no_false_negatives(spark):
    values_df = spark.range(1000)
    blocks_df = build_filter(values_df, "id", most_blocks=4)
    assert blocks_df.count() == 4
    assert (
        probe_filter(values_df, "id", blocks_df, "found")
        .filter(~F.col("found"))
        .isEmpty()
    )
