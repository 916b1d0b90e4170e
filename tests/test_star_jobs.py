"""Tests for star schema jobs: validation rules, idempotency and crash recovery."""

from datetime import date

import pytest

from tests.support import collect_sorted_rows, settings
from tillhouse.audits.star import validate_row_counts
from tillhouse.errors import ReconciliationError
from tillhouse.operators.frames import literal_rows
from tillhouse.plans.maintenance import remove_double_loads
from tillhouse.schema import (
    DIM_PRODUCT,
    ORDER,
    PRODUCT,
)
from tillhouse.streaming.loads import build_fact_load_job

MARCH = date(2019, 3, 1)


def assert_same_tables(star, expected, *tables):
    for table in tables:
        assert collect_sorted_rows(
            star.read(table), *table.columns
        ) == collect_sorted_rows(expected.read(table))


def test_row_count_mismatch_fails_reconciliation(spark):
    column_types = {
        "source": "string",
        "outcome": "string",
        "row_count": "int",
        "source_rows": "int",
    }
    outcomes = [("orders", "loaded", 8, 10), ("orders", "rejected", 3, 10)]
    counts_df = literal_rows(spark, column_types, outcomes)
    with pytest.raises(ReconciliationError, match="10 rows"):
        validate_row_counts(counts_df.selectExpr("*", "0 AS units"))
