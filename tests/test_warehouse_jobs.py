"""Tests for jobs spanning the store and star schema: nightly load, file rollback and publishing."""

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    make_till_row,
    write_data_folder,
)
from tests.test_worked_examples import ORDERS, TABLES, A, make_sale
from tillhouse.operators.parallel import map_parallel
from tillhouse.plans import star_queries
from tillhouse.plans.normalize import load_files
from tillhouse.schema import (
    DIM_BRANCH,
    FACT_ORDER,
    NORMALIZED_TABLES,
    ORDER,
    PRODUCT,
    QUARANTINE_TABLES,
    STAR_TABLES,
    TILL_LINES,
    TILL_ROWS,
)

OUTPUT_TABLES = (*QUARANTINE_TABLES, *NORMALIZED_TABLES, *STAR_TABLES)


def collect_output_tables(store) -> dict:
    return {table: collect_sorted_rows(store.read(table)) for table in OUTPUT_TABLES}


def test_nightly_load_reports_results_by_day(spark, tmp_path):
    late_sale = make_sale(30, A, datetime(2019, 3, 31, 9))
    early_sale = make_sale(31, A, datetime(2018, 12, 30))
    delivery = [
        make_till_row(sale_date="3/31/2019"),
        make_till_row(sale_date="4/1/2019"),
    ]
    tables = TABLES | {ORDER: [*ORDERS, late_sale, early_sale], TILL_ROWS: delivery}
    daily_rows = collect_sorted_rows(
        star_queries.run_nightly_load(spark, write_data_folder(tmp_path, tables))
    )
    assert daily_rows[:2] == [
        (20181230, True, 1, 0, 0, 0, 10),
        (20181231, True, 0, 0, 0, 0, 0),
    ]
    assert daily_rows[91:] == [
        (20190331, True, 1, 1, 1, 0, 36),
        (20190401, False, 0, 0, 0, 1, 0),
    ]


def test_rolling_back_files_with_invalid_headers_matches_fresh_load(
    spark, sample_data, tmp_path
):
    header_pattern = "Invoice ID,Branch,City,%,gross income,Rating"
    valid_files_sql = f"SELECT file_id FROM till_lines WHERE line_no = 1 AND line LIKE '%{header_pattern}'"
    lines = collect_sorted_rows(
        run_sql(sample_data, f"FROM till_lines WHERE file_id IN ({valid_files_sql})")
    )
    valid_data_dir = write_data_folder(tmp_path, {TILL_LINES: lines})

    report = star_queries.withdraw_loaded_files(spark, sample_data).toArrow()
    assert report["rows_before"] != report["rows_after"]
    expected = collect_sorted_rows(
        star_queries.run_warehouse_end_to_end(spark, valid_data_dir)
    )
    assert (
        collect_sorted_rows(report, "table_name", "rows_after", "revenue_after")
        == expected
    )


def test_publish_excludes_dimension_rows_with_null_names_and_their_facts(
    spark, tmp_path
):
    report_df = star_queries.publish_star_to_database(
        spark, write_data_folder(tmp_path, TABLES)
    )
    assert collect_sorted_rows(report_df) == [
        ("dds.dim_branch", 2, 1, None),
        ("dds.dim_calendar", 90, 0, None),
        ("dds.dim_customer", 1, 1, None),
        ("dds.dim_paymenttype", 2, 0, None),
        ("dds.dim_product", 4, 0, None),
        ("dds.fact_order", 2, 4, 35),
        ("rejected.customer", 1, 0, None),
        ("rejected.order", 12, 0, None),
        ("rejected.product", 1, 0, None),
    ]


def test_empty_tables_produce_reports_with_zero_totals(spark, empty_data):
    queries = (
        star_queries.run_nightly_load,
        star_queries.withdraw_loaded_files,
        star_queries.publish_star_to_database,
    )
    reports = map_parallel(
        spark, lambda query: collect_sorted_rows(query(spark, empty_data)), queries
    )
    assert list(map(len, reports)) == [89, 20, 9]
    assert not any(row[-1] for report in reports for row in report)


def test_database_enforces_configured_not_null_constraints(spark, database):
    database.create_tables([DIM_BRANCH], without_nulls=FACT_ORDER.parents)
    with pytest.raises(Py4JJavaError, match="NULL"):
        database.append(
            DIM_BRANCH, make_dataframe(spark, DIM_BRANCH, [(0, 0, "North", None)])
        )
