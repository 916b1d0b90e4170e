"""Test queries against their SQL definitions on sample, edge-case and empty tables."""

import pytest

from tests.support import assert_same_rows, run_reference_query, watching_writes
from tillhouse.catalog import QUERIES
from tillhouse.definitions import list_definition_names
from tillhouse.operators.parallel import map_parallel

UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def unscalable_steps(rows) -> list[str]:
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    return [operator for operator in UNSCALABLE_STEPS if operator in plan]


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & list_definition_names()))
def test_query_matches_sql_definition(
    spark, name, sample_data, awkward_data, empty_data
):
    def check_query(data_dir: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        actual = result_df.toArrow()
        expected = run_reference_query(data_dir, name)

        assert_same_rows(actual, expected)
        extra_columns = set(actual.column_names) - set(expected.column_names)
        assert all(
            col.endswith("_id") and not actual[col].null_count for col in extra_columns
        )
        if "order_id" in extra_columns:
            assert len(actual["order_id"].unique()) == actual.num_rows
        assert not unscalable_steps(result_df)

    with watching_writes(unscalable_steps) as write_plan_violations:
        map_parallel(spark, check_query, (sample_data, awkward_data, empty_data))
    assert not any(write_plan_violations)
