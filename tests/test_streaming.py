"""Tests that streaming jobs produce the same tables regardless of arrival order or crash timing."""

import os
import random
import re
import time
from dataclasses import replace
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Crash,
    CrashingStore,
    make_arrow_table,
    assert_same_rows,
    run_reference_query,
    make_dataframe,
    order,
    collect_sorted_rows,
    make_till_row,
    write_till_file,
)
from tillhouse.errors import InputError
from tillhouse.periods import CLOSING_DATE
from tillhouse.plans.dimensions import load_dimensions
from tillhouse.plans.history import DAILY_TOTALS, restate_daily_totals
from tillhouse.plans.views import denormalize_orders
from tillhouse.schema import FACT_ORDER, ORDER, REJECTED_ORDER, TILL_ROWS
from tillhouse.streaming import loads, queries, runner, sessions, totals

# Maps each query name to its job and a function that reads its result from the store.
JOBS = {
    "stream_drop_repeats": (
        loads.drop_repeats(),
        lambda store: store.read(loads.DEDUPLICATED_ARRIVALS),
    ),
    "stream_normalize_orders": (
        loads.build_normalization_job(),
        lambda store: denormalize_orders(store, store.read(ORDER)),
    ),
    "stream_upsert_sales": (
        totals.build_sales_upsert_job(),
        lambda store: store.read(totals.LATEST_SALES),
    ),
    "stream_hourly_revenue": (
        totals.build_hourly_revenue_job(),
        lambda store: store.read(totals.HOURLY_REVENUE),
    ),
    "stream_quality_alerts": (
        totals.build_quality_alerts_job(),
        lambda store: store.read(totals.QUALITY_ALERTS),
    ),
    "stream_trading_sessions": (
        sessions.build_sessionization_job(),
        sessions.current_sessions,
    ),
}


def write_shuffled_files(data_dir, table, output_dir) -> str:
    """Write the table's rows in random order to three Parquet files and return their directory."""
    arrow_table = pq.read_table(f"{data_dir}/{table.flat_name}.parquet")
    indices = random.Random(0).sample(range(arrow_table.num_rows), arrow_table.num_rows)
    output_dir.mkdir()
    for file_index in range(3):
        pq.write_table(
            arrow_table.take(indices[file_index::3]),
            output_dir / f"{file_index}.parquet",
        )
    return str(output_dir)


def run_file_by_file(job, input_path, store):
    query = runner.start(job, input_path, store, batch_bytes=1)
    query.awaitTermination()
    return query


def run_until_crash(job, input_path, store):
    with pytest.raises(StreamingQueryException, match="Crash"):
        run_file_by_file(job, input_path, store)


def test_stream_compacts_only_changed_date_partitions(store, tmp_path):
    landing_dir = tmp_path / "landing"
    job = totals.build_sales_upsert_job()
    landing_dir.mkdir()
    for file_index, days in enumerate([(5, 6, 7), (6,), (6, 7), (6,), (8,), (7,)]):
        rows = [make_till_row(sale_date=f"1/{day}/2019") for day in days]
        pq.write_table(
            make_arrow_table(TILL_ROWS, rows), landing_dir / f"{file_index}.parquet"
        )
        os.utime(
            landing_dir / f"{file_index}.parquet", (file_index + 1, file_index + 1)
        )
    runner.start(
        job, str(landing_dir), store, batch_bytes=1, most_parts=1
    ).awaitTermination()

    sales_df = store.read(totals.LATEST_SALES)
    expected_counts = [(20190105, 1), (20190106, 4), (20190107, 3), (20190108, 1)]
    assert collect_sorted_rows(sales_df, "date_key", "deliveries") == expected_counts
    compacted_partitions = [
        path.split("/")[-2] for path in sales_df.inputFiles() if "-days/" in path
    ]
    assert sorted(compacted_partitions) == [
        f"date_key=2019010{day}" for day in (6, 7, 8)
    ]


def get_input_folder_kinds(df) -> list[str]:
    """Return the write mode of each part directory that the DataFrame reads, in write order."""
    parts = {
        re.search(r"/part=(\d+)-([a-z]+)", path).groups() for path in df.inputFiles()
    }
    return [mode for _, mode in sorted(parts)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loads.ingest_files(), loads.CLEAN_ARRIVALS),
        (loads.drop_repeats(), loads.DEDUPLICATED_ARRIVALS),
        (loads.build_normalization_job(), ORDER),
    ],
)
def test_stream_compacts_each_appended_batch_only_once(store, tmp_path, job, table):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name in "abcde":
        if job.source:
            pq.write_table(
                make_arrow_table(TILL_ROWS, [make_till_row(invoice=name)]),
                landing_dir / name,
            )
        else:
            write_till_file(landing_dir / name, [make_till_row(invoice=name)])
    runner.start(
        job, str(landing_dir), store, batch_bytes=1, most_parts=1
    ).awaitTermination()

    assert collect_sorted_rows(store.read(table), "invoice") == [
        (name,) for name in "abcde"
    ]
    assert get_input_folder_kinds(store.read(table)) == ["gather", "gather", "append"]


def test_append_compaction_preserves_changes_and_committed_loads_after_crash(
    spark, store
):
    def append_orders(*order_ids: int) -> None:
        for order_id in order_ids:
            store.append(
                ORDER,
                make_dataframe(spark, ORDER, [order(order_id)]),
                f"load-{order_id}",
            )

    append_orders(1, 2)
    store.delete(ORDER, make_dataframe(spark, ORDER, [order(1), order(3)]))
    append_orders(3, 4)
    os.makedirs(f"{store.location(ORDER)}/part=000000006-gather/_temporary")
    assert collect_sorted_rows(store.read(ORDER), "order_id") == [(2,), (3,), (4,)]

    store.gather_appends(ORDER)
    append_orders(3, 4)
    store.upsert(ORDER, make_dataframe(spark, ORDER, [order(4, quantity=9)]))
    assert collect_sorted_rows(store.read(ORDER), "order_id", "quantity") == [
        (2, 2),
        (3, 2),
        (4, 9),
    ]
    assert get_input_folder_kinds(store.read(ORDER)) == [
        "append",
        "append",
        "delete",
        "gather",
        "upsert",
    ]


def test_compacted_facts_and_rejects_match_single_batch_load(
    awkward_data, awkward_store, store, tmp_path
):
    load_dimensions(awkward_store, store)
    job = loads.build_fact_load_job(CLOSING_DATE)
    input_path = write_shuffled_files(awkward_data, ORDER, tmp_path / "landing")
    runner.start(job, input_path, store, batch_bytes=1, most_parts=2).awaitTermination()

    expected_sales = run_reference_query(awkward_data, "valid_sales").select(
        ["order_id", "total"]
    )
    assert_same_rows(store.read(FACT_ORDER), expected_sales)
    assert_same_rows(
        store.read(REJECTED_ORDER), run_reference_query(awkward_data, "rejected_orders")
    )
    assert get_input_folder_kinds(store.read(FACT_ORDER)) == ["gather"]


@pytest.mark.parametrize("job", [loads.ingest_files(), totals.build_sales_upsert_job()])
def test_files_with_old_mtimes_are_processed_exactly_once(store, tmp_path, job):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, age_in_days in (("new", 0), ("old", 365), ("older", 400)):
        if job.source:
            pq.write_table(
                make_arrow_table(TILL_ROWS, [make_till_row(invoice=name)]),
                landing_dir / name,
            )
        else:
            write_till_file(landing_dir / name, [make_till_row(invoice=name)])
        os.utime(landing_dir / name, (time.time() - age_in_days * 86400,) * 2)
        run_file_by_file(job, str(landing_dir), store)

    invoices = collect_sorted_rows(
        store.read(job.updates or loads.CLEAN_ARRIVALS), "invoice"
    )
    assert invoices == [("new",), ("old",), ("older",)]


def test_multi_file_table_can_be_streamed(spark, awkward_data, tmp_path):
    write_shuffled_files(awkward_data, ORDER, tmp_path / "nds_order.parquet")
    result_df = queries.stream_trading_sessions(spark, str(tmp_path))
    assert_same_rows(
        result_df, run_reference_query(awkward_data, "stream_trading_sessions")
    )


def test_stream_prunes_unused_columns(awkward_data, store, tmp_path, capsys):
    input_path = write_shuffled_files(awkward_data, ORDER, tmp_path / "landing")
    query = runner.start(sessions.build_sessionization_job(), input_path, store)
    query.awaitTermination()
    query.explain()
    assert (
        "struct<branch_id:bigint,quantity:int,dt:timestamp>" in capsys.readouterr().out
    )


def test_crash_between_fact_and_reject_writes_loses_no_orders(
    awkward_data, awkward_store, store, tmp_path
):
    load_dimensions(awkward_store, store)
    job = loads.build_fact_load_job(CLOSING_DATE)
    input_path = write_shuffled_files(awkward_data, ORDER, tmp_path / "landing")
    run_until_crash(job, input_path, CrashingStore(store, REJECTED_ORDER))
    run_file_by_file(job, input_path, store)

    expected_sales = run_reference_query(awkward_data, "valid_sales").select(
        ["order_id", "total"]
    )
    assert_same_rows(store.read(FACT_ORDER), expected_sales)
    assert_same_rows(
        store.read(REJECTED_ORDER), run_reference_query(awkward_data, "rejected_orders")
    )


def test_batch_retried_next_day_keeps_original_run_date(
    spark, awkward_store, store, monkeypatch
):
    load_dimensions(awkward_store, store)
    orders_df = make_dataframe(spark, ORDER, [order(1, dt=datetime(2019, 1, 5, 13))])
    monkeypatch.setattr(loads, "today", lambda: date(2019, 1, 5))
    with pytest.raises(Crash):
        loads.build_fact_load_job().write(
            CrashingStore(store, FACT_ORDER), orders_df, "batch"
        )
    monkeypatch.setattr(loads, "today", lambda: date(2019, 1, 6))
    loads.build_fact_load_job().write(store, orders_df, "batch")
    assert store.read(FACT_ORDER).count() + store.read(REJECTED_ORDER).count() == 1


def test_till_files_are_ingested_exactly_once_across_restart(store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = loads.ingest_files()
    input_path = str(landing_dir)
    write_till_file(
        landing_dir / "first.csv", [make_till_row(), make_till_row(city=None)]
    )
    run_until_crash(job, input_path, CrashingStore(store, loads.INCOMPLETE_ARRIVALS))
    write_till_file(
        landing_dir / "second.csv", [make_till_row(), make_till_row(sale_time="9:08")]
    )
    run_file_by_file(job, input_path, store)

    source_files = collect_sorted_rows(store.read(loads.CLEAN_ARRIVALS), "source_file")
    assert [path.split("/")[-1] for (path,) in source_files] == [
        "first.csv",
        *["second.csv"] * 2,
    ]
    assert collect_sorted_rows(store.read(loads.INCOMPLETE_ARRIVALS), "missing") == [
        ("city",)
    ]


def test_till_files_stream_directly_into_normalized_store(store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, rows in (
        ("first", [make_till_row()]),
        ("second", [make_till_row(), make_till_row(branch="East")]),
    ):
        write_till_file(landing_dir / f"{name}.csv", rows)
        run_file_by_file(loads.load_files(), str(landing_dir), store)

    orders_df = denormalize_orders(store, store.read(ORDER))
    assert collect_sorted_rows(orders_df, "branch_id", "branch") == [
        (0, "North"),
        (0, "North"),
        (1, "East"),
    ]


def test_streaming_fact_load_fails_without_dimensions(spark, store):
    with pytest.raises(InputError):
        loads.build_fact_load_job().write(
            store, make_dataframe(spark, ORDER, [order(1)]), "batch"
        )
    assert not store.exists(REJECTED_ORDER)


def test_late_order_merges_two_sessions_across_midnight(spark, store):
    midnight = datetime(2019, 1, 6)
    gap = timedelta(minutes=30)
    next_session_start = midnight + 2 * gap + timedelta(microseconds=1)
    batches = {
        "early": [midnight - gap, midnight + gap, next_session_start],
        "late": [midnight],
    }
    for load_name, timestamps in batches.items():
        orders_df = make_dataframe(spark, ORDER, [order(0, dt=dt) for dt in timestamps])
        sessions.update_sessions(store, orders_df, load_name)

    merged_session = (0, midnight - gap, midnight + gap, 3, 6)
    assert collect_sorted_rows(sessions.current_sessions(store)) == [
        merged_session,
        (0, next_session_start, next_session_start, 1, 2),
    ]
    assert (next_session_start,) not in collect_sorted_rows(
        store.read_load(sessions.TRADING_SESSIONS, "late"), "first_dt"
    )


def test_restatement_writes_only_affected_dates_and_is_idempotent_per_batch(
    spark, store
):
    initial_df = make_dataframe(
        spark, TILL_ROWS, [make_till_row(), make_till_row(sale_date="1/6/2019")]
    )
    late_df = make_dataframe(spark, TILL_ROWS, [make_till_row()])
    restate_daily_totals(store, initial_df, 1)
    restate_daily_totals(store, late_df, 3)
    assert collect_sorted_rows(
        store.read_load(DAILY_TOTALS, "batch-3"), "date_key"
    ) == [(20190105,)]

    store.compact(DAILY_TOTALS)
    assert spark.read.parquet(*store.read(DAILY_TOTALS).inputFiles()).count() == 2
    restate_daily_totals(store, late_df, 3)
    restate_daily_totals(store, late_df, 2)
    daily_rows = collect_sorted_rows(
        store.read(DAILY_TOTALS), "date_key", "row_count", "last_batch"
    )
    assert daily_rows == [(20190105, 3, 3), (20190106, 1, 1)]
