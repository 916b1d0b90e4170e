from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    collect_sorted_rows,
    settings,
    make_till_row,
    write_till_file,
)
from tillhouse.catalog import QUERIES
from tillhouse.cli import main
from tillhouse.plans.history import BRANCH_VERSIONS, DAILY_TOTALS
from tillhouse.reports.dashboards import DASHBOARD_PANELS
from tillhouse.schema import FACT_ORDER, ORDER, REJECTED_ORDER, TILL_ROWS
from tillhouse.session import get_spark_session
from tillhouse.streaming.totals import LATEST_SALES

SALES = [
    make_till_row(),
    make_till_row(sale_date="12/30/2018"),
    make_till_row(invoice="VOID"),
    make_till_row(tax=None),
]


@pytest.fixture
def run(spark):
    def run_command(command: str) -> int:
        return main(command.split(), spark)

    return run_command


@pytest.fixture
def files(tmp_path) -> str:
    return write_till_file(tmp_path / "till.csv", SALES)


def test_end_to_end_from_csv_to_star_schema_dashboards_and_report(
    run, spark, store, files, tmp_path, capsys
):
    root = store.root
    assert (
        run(f"run --files {files} --quarantine {root} --store {root} --star {root}")
        == 0
    )
    assert "incomplete_rows=1" in capsys.readouterr().out
    for command in (
        f"retry-rejects --star {root}",
        f"refresh-star --store {root} --star {root} --since 2019-01-01",
        f"merge-products --folder {root}",
        f"purge --folder {root}",
        f"compact-tables --folder {root}",
        f"refresh-dashboards --star {root} --folder {root} --months 201901",
        f"query --name payment_mix --data {root} --output {tmp_path}/mix",
    ):
        assert run(command) == 0

    assert collect_sorted_rows(store.read(FACT_ORDER), "date_key", "total") == [
        (20181230, 21),
        (20190105, 21),
    ]
    assert collect_sorted_rows(store.read(REJECTED_ORDER), "reasons") == [("invoice",)]
    assert set(
        collect_sorted_rows(store.read(DASHBOARD_PANELS), "month", "revenue")
    ) == {(201901, 21)}
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/mix"), "month") == [
        (201812,),
        (201901,),
    ]


def test_loads_store_and_star_schema_over_jdbc(
    run, spark, database, store, files, tmp_path
):
    incremental_file = write_till_file(
        tmp_path / "later.csv", [make_till_row(), make_till_row(sale_time="14:00")]
    )
    with settings(spark, {"spark.tillhouse.jdbc.url": database.settings.url}):
        assert (
            run(
                f"load-store --files {files} --quarantine {store.root} --store database"
            )
            == 0
        )
        assert run("advance-sequences --store database") == 0
        assert (
            run(
                f"append --files {incremental_file} --quarantine {store.root} --store database"
            )
            == 0
        )
        assert (
            run("load-star --store database --star database --run-date 2019-03-31") == 0
        )
    row_counts = [
        database.read(table).count() for table in (ORDER, FACT_ORDER, REJECTED_ORDER)
    ]
    assert row_counts == [4, 3, 1]


def test_failed_stage_skips_downstream_stages(run, store, tmp_path, caplog):
    root = store.root
    missing_path = tmp_path / "absent"
    assert (
        run(
            f"run --files {missing_path} --quarantine {root} --store {root} --star {root}"
        )
        == 1
    )
    assert "cannot read" in caplog.text and not Path(root).exists()


def test_commands_process_typed_parquet_input(run, store, files, tmp_path):
    root, input_dir = store.root, tmp_path / "rows"
    input_dir.mkdir()
    correction = make_till_row(
        quantity=4, tax=Decimal(2), received_at=datetime(2019, 2, 1)
    )
    pq.write_table(
        make_arrow_table(TILL_ROWS, [make_till_row(), correction]),
        input_dir / "delivery.parquet",
    )
    for command in (
        f"load-store --files {files} --quarantine {root} --store {root}",
        f"merge --rows {input_dir} --quarantine {root} --store {root} --load february",
        f"restate --rows {input_dir} --folder {root} --batch 1",
        f"track-branches --rows {input_dir} --folder {root}",
        f"stream --job latest-sales --arrivals {input_dir} --folder {root}",
    ):
        assert run(command) == 0

    assert collect_sorted_rows(store.read(ORDER), "quantity") == [(2,), (2,), (4,)]
    assert collect_sorted_rows(store.read(DAILY_TOTALS), "units") == [(6,)]
    assert collect_sorted_rows(store.read(BRANCH_VERSIONS), "branch", "city") == [
        ("North", "Aston")
    ]
    assert collect_sorted_rows(store.read(LATEST_SALES), "quantity", "deliveries") == [
        (4, 2)
    ]


def test_repairs_and_corrections_propagate_to_star_schema(run, spark, store, tmp_path):
    root = store.root
    corrections_path = tmp_path / "rows.parquet"
    sales = [make_till_row(), make_till_row(), make_till_row(sale_time="9:08")]
    files = write_till_file(tmp_path / "till.csv", sales)
    pq.write_table(
        make_arrow_table(TILL_ROWS, [make_till_row(quantity=4)]), corrections_path
    )
    for command in (
        f"load-store --files {files} --quarantine {root} --store {root}",
        f"repair --quarantine {root} --store {root} --load repair",
        f"load-star --store {root} --star {root}",
        f"remove-doubles --store {root} --star {root}",
        f"merge --rows {corrections_path} --quarantine {root} --store {root} --load february",
        f"correct-star --store {root} --star {root} --load february",
    ):
        assert run(command) == 0

    statement = "SELECT total FROM dds_fact_order"
    output_path = f"{tmp_path}/totals"
    assert (
        main(
            ["sql", "--data", root, "--statement", statement, "--output", output_path],
            spark,
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [(21,), (41,)]


def test_query_rejects_unsupported_option(run, empty_data, caplog):
    assert (
        run(f"query --name audit_keys --data {empty_data} --run-date 2019-03-31") == 1
    )
    assert "takes no --run-date" in caplog.text


def test_get_spark_session_preserves_existing_config(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert (
            get_spark_session().conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
        )


def test_list_queries_prints_every_query_with_description(capsys):
    assert main(["list-queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
