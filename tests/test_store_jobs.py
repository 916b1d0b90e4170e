"""Tests for normalized store jobs: ID assignment, idempotency and crash recovery."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.support import (
    FORCE_SHUFFLE_CONF,
    Crash,
    CrashingStore,
    get_file_mtimes,
    make_dataframe,
    collect_sorted_rows,
    settings,
    make_till_row,
    write_till_file,
)
from tillhouse.audits.constraints import find_orphans
from tillhouse.errors import InputError
from tillhouse.plans import intake, repair
from tillhouse.plans.deliveries import (
    ORDER_CORRECTIONS,
    append_new_sales,
    merge_corrections,
)
from tillhouse.plans.maintenance import merge_duplicate_products, purge_unused_parents
from tillhouse.plans.normalize import LoadReport, load_files, load_rows, start_load
from tillhouse.plans.sequences import advance_sequences, compute_id_stats
from tillhouse.plans.views import ORDER_DETAIL_COLUMNS, denormalize_orders
from tillhouse.schema import (
    BRANCH,
    CITY,
    INCOMPLETE_ROWS,
    NORMALIZED_TABLES,
    ORDER,
    PRODUCT,
    QUARANTINE_TABLES,
    RELEASED_ROWS,
    TILL_ROWS,
    UNDATED_ROWS,
)

OUTPUT_TABLES = (*QUARANTINE_TABLES, *NORMALIZED_TABLES)
DELIVERY = [
    make_till_row(),
    make_till_row(),
    make_till_row(branch="South", city="Brill", unitprice=Decimal("-1.00")),
    make_till_row(city="Cole", sale_time="9:08"),
    make_till_row(city="Dunn", rating=None),
]


def ids(store, table) -> list[int]:
    return [value for (value,) in collect_sorted_rows(store.read(table), table.id)]


def collect_order_values(store) -> list[tuple]:
    return collect_sorted_rows(
        denormalize_orders(store, store.read(ORDER)), *ORDER_DETAIL_COLUMNS
    )


def test_multi_partition_load_assigns_contiguous_ids_and_correct_foreign_keys(
    spark, store, awkward_store
):
    df = awkward_store.read(TILL_ROWS).repartition(5)
    with settings(spark, FORCE_SHUFFLE_CONF):
        report = load_rows(df, store, store, "load")

    assert (
        report.incomplete_rows + report.undated_rows + report.new_orders == df.count()
    )
    for table in NORMALIZED_TABLES:
        actual_ids = ids(store, table)
        assert actual_ids == list(range(len(actual_ids)))
    assert collect_order_values(store) == collect_sorted_rows(
        intake.filter_loadable_rows(df), *ORDER_DETAIL_COLUMNS
    )


def test_task_retries_do_not_lose_or_duplicate_rows(store, awkward_store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    df = awkward_store.read(TILL_ROWS)
    load_rows(
        df.repartition(3).mapInArrow(fail_first_attempt, df.schema),
        store,
        store,
        "load",
    )
    assert collect_order_values(store) == collect_sorted_rows(
        intake.filter_loadable_rows(df), *ORDER_DETAIL_COLUMNS
    )
    assert ids(store, ORDER) == list(range(store.read(ORDER).count()))


def test_valid_files_load_once_without_quarantine(store, tmp_path):
    path = write_till_file(tmp_path / "till.csv", [make_till_row()])
    assert load_files(path, store, store).new_orders == 1
    assert not (Path(store.root) / "quarantine").exists()

    mtimes_before = get_file_mtimes(store.root)
    assert load_files(path, store, store).new_orders == 0
    assert get_file_mtimes(store.root) == mtimes_before


def test_unreadable_input_fails_without_writing(store, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    write_till_file(input_dir / "sound.csv", DELIVERY)
    # Simulate a corrupt file: plain text with a .gz extension.
    (input_dir / "damaged.csv.gz").write_text("not gzip")
    for path in (input_dir, tmp_path / "absent"):
        with pytest.raises(InputError):
            load_files(str(path), store, store)
    assert not Path(store.root).exists()


@pytest.mark.parametrize("fatal_table", [CITY, PRODUCT, UNDATED_ROWS, ORDER], ids=repr)
def test_restart_writes_only_missing_outputs(spark, store, fatal_table):
    df = make_dataframe(spark, TILL_ROWS, DELIVERY)
    crashing_store = CrashingStore(store, fatal_table)
    with pytest.raises(Crash):
        load_rows(df, crashing_store, crashing_store, "load")
    mtimes_before = get_file_mtimes(store.root)

    assert load_rows(df, store, store, "load") == LoadReport("load", 1, 1, 3)
    assert mtimes_before.items() < get_file_mtimes(store.root).items()
    assert collect_sorted_rows(store.read(CITY)) == [
        (0, "Aston"),
        (1, "Brill"),
        (2, "Cole"),
    ]
    assert (ids(store, PRODUCT), ids(store, ORDER)) == ([0, 1], [0, 1, 2])
    assert store.read(INCOMPLETE_ROWS).count() == store.read(UNDATED_ROWS).count() == 1
    assert collect_order_values(store) == collect_sorted_rows(
        intake.filter_loadable_rows(df), *ORDER_DETAIL_COLUMNS
    )


def test_load_between_crash_and_restart_causes_no_id_collisions(spark, store):
    interrupted_df = make_dataframe(spark, TILL_ROWS, DELIVERY)
    other_df = make_dataframe(
        spark, TILL_ROWS, [make_till_row(branch="West", city="Eyam"), make_till_row()]
    )
    with pytest.raises(Crash):
        load_rows(interrupted_df, CrashingStore(store, BRANCH), store, "stopped")
    load_rows(other_df, store, store, "other")
    load_rows(interrupted_df, store, store, "stopped")

    assert [len(set(ids(store, table))) for table in (CITY, BRANCH, ORDER)] == [4, 4, 5]
    assert collect_order_values(store) == collect_sorted_rows(
        intake.filter_loadable_rows(interrupted_df.union(other_df)),
        *ORDER_DETAIL_COLUMNS
    )


def test_interrupted_load_cannot_resume_with_different_input(spark, store):
    start_load(make_dataframe(spark, TILL_ROWS, DELIVERY), store, store, "load")
    with pytest.raises(InputError):
        load_rows(
            make_dataframe(spark, TILL_ROWS, [make_till_row(city="Eyam")]),
            store,
            store,
            "load",
        )
    assert not store.exists(ORDER)


def test_load_assigns_ids_from_advanced_sequences(spark, store):
    load_rows(
        make_dataframe(spark, TILL_ROWS, [make_till_row()]), store, store, "first"
    )
    store.append(BRANCH, make_dataframe(spark, BRANCH, [(40, 70, "Added by hand")]))
    advance_sequences(store)
    load_rows(
        make_dataframe(spark, TILL_ROWS, [make_till_row(city="Brill")]),
        store,
        store,
        "second",
    )
    assert (ids(store, BRANCH), ids(store, CITY)) == ([0, 40, 41], [0, 71])


def test_append_continues_id_sequences_and_is_idempotent(awkward_store):
    store, base = awkward_store, awkward_store.base
    next_ids = dict(
        collect_sorted_rows(compute_id_stats(base), "table_name", "next_id")
    )
    append_new_sales(base.read(TILL_ROWS), store, store, "first")

    for table in NORMALIZED_TABLES:
        new_rows = collect_sorted_rows(store.read_load(table, "first"))
        first_id = next_ids[table.flat_name]
        assert new_rows and [row[0] for row in new_rows] == list(
            range(first_id, first_id + len(new_rows))
        )
        assert (
            collect_sorted_rows(store.read(table))
            == collect_sorted_rows(base.read(table)) + new_rows
        )

    assert append_new_sales(base.read(TILL_ROWS), store, store, "again").new_orders == 0
    assert all(store.read_load(table, "again").isEmpty() for table in OUTPUT_TABLES)


def test_merge_preserves_ids_recovers_from_crash_and_is_idempotent(awkward_store):
    store, base = awkward_store, awkward_store.base
    with pytest.raises(Crash):
        merge_corrections(
            base.read(TILL_ROWS), CrashingStore(store, ORDER), store, "first"
        )
    assert collect_sorted_rows(store.read(ORDER)) == collect_sorted_rows(
        base.read(ORDER)
    )

    report = merge_corrections(base.read(TILL_ROWS), store, store, "first")
    id_columns = (ORDER.id, *ORDER.references)
    stored_ids = collect_sorted_rows(store.read(ORDER), *id_columns)[
        : -report.new_orders
    ]
    assert stored_ids == collect_sorted_rows(base.read(ORDER), *id_columns)
    assert collect_sorted_rows(
        find_orphans(store, ORDER), ORDER.id
    ) == collect_sorted_rows(find_orphans(base, ORDER), ORDER.id)

    snapshot = [collect_sorted_rows(store.read(table)) for table in OUTPUT_TABLES]
    merge_corrections(base.read(TILL_ROWS), store, store, "again")
    assert [
        collect_sorted_rows(store.read(table)) for table in OUTPUT_TABLES
    ] == snapshot
    assert set(collect_sorted_rows(store.read(ORDER_CORRECTIONS), "load")) == {
        ("first",)
    }


def test_merging_duplicate_products_preserves_order_values(awkward_store):
    store = awkward_store
    orders_before = collect_order_values(store)
    with pytest.raises(Crash):
        merge_duplicate_products(CrashingStore(store, PRODUCT))
    assert collect_order_values(store) == orders_before

    merge_duplicate_products(store)
    assert collect_order_values(store) == orders_before
    assert set(ids(store.base, PRODUCT)) - set(ids(store, PRODUCT)) == {2}
    mtimes_before = get_file_mtimes(store.root)
    assert (
        merge_duplicate_products(store).isEmpty()
        and get_file_mtimes(store.root) == mtimes_before
    )


def test_purge_deletes_only_unreferenced_parent_rows(awkward_store):
    orders_before = collect_order_values(awkward_store)
    purge_unused_parents(awkward_store)
    assert set(ids(awkward_store.base, BRANCH)) - set(ids(awkward_store, BRANCH)) == {9}
    assert collect_order_values(awkward_store) == orders_before


def test_unrepairable_rows_remain_quarantined(awkward_store):
    store = awkward_store
    quarantined = intake.stage_delivery(store.read(TILL_ROWS)).incomplete
    intake.quarantine_rows(store, INCOMPLETE_ROWS, quarantined, "load")
    repaired_df = repair.repair_quarantine(store.read(INCOMPLETE_ROWS), store, store)
    assert set(collect_sorted_rows(repaired_df, "repaired")) >= {
        ("city",),
        ("city,tax",),
    }
    assert (
        repaired_df.count() + store.read(INCOMPLETE_ROWS).count() == quarantined.count
    )


def test_only_unambiguous_dates_and_times_are_repaired(spark):
    expected_dt = datetime(2019, 1, 5, 9, 8)
    expected = {
        ("2019-01-05", "9:08"): expected_dt,
        ("5.1.2019", "09.08"): expected_dt,
        ("1/5/19", "09:08:59"): expected_dt,
        (" 1/5/2019", "09:08 "): expected_dt,
        ("2/30/2019", "09:08"): None,
        ("13/1/2019", "09:08"): None,
        ("1/5/2019", "24:00"): None,
        ("1/5/2019", "9:8"): None,
    }
    rows = [
        make_till_row(invoice=day + time, sale_date=day, sale_time=time)
        for day, time in expected
    ]
    repaired_df = intake.with_sale_time(
        repair.standardize_times(make_dataframe(spark, TILL_ROWS, rows))
    )
    actual = dict(collect_sorted_rows(repaired_df, "invoice", "dt"))
    assert actual == {day + time: dt for (day, time), dt in expected.items()}


@pytest.mark.parametrize("fatal_table", [ORDER, INCOMPLETE_ROWS], ids=repr)
def test_resumed_repair_preserves_rows_quarantined_after_crash(
    spark, store, fatal_table
):
    delivery = [
        make_till_row(invoice="sound"),
        make_till_row(invoice="gaps", city=None, tax=None, sale_time="9:08"),
        make_till_row(invoice="other form", sale_date="2019-01-05"),
        make_till_row(invoice="impossible", sale_time="24:00"),
        make_till_row(invoice="unrated", city=None, rating=None),
    ]
    load_rows(make_dataframe(spark, TILL_ROWS, delivery), store, store, "first")
    crashing_store = CrashingStore(store, fatal_table)
    with pytest.raises(Crash):
        repair.reload_quarantine(crashing_store, crashing_store, "repair")
    second_delivery_df = make_dataframe(
        spark, TILL_ROWS, [make_till_row(invoice="later", tax=None)]
    )
    load_rows(second_delivery_df, store, store, "second")
    repair.reload_quarantine(store, store, "repair")

    assert collect_sorted_rows(store.read(ORDER), "invoice") == [
        ("gaps",),
        ("other form",),
        ("sound",),
    ]
    assert collect_sorted_rows(store.read(UNDATED_ROWS), "invoice") == [("impossible",)]
    still_incomplete = collect_sorted_rows(
        store.read(INCOMPLETE_ROWS), "invoice", "missing"
    )
    assert still_incomplete == [("later", "tax"), ("unrated", "city,rating")]


def test_repair_counts_each_row_once_despite_redelivery(spark, store):
    delivery = [
        make_till_row(),
        *[make_till_row(invoice="twice", tax=None)] * 2,
        make_till_row(sale_date="2019-01-05"),
        make_till_row(city=None, quantity=3),
        make_till_row(invoice="unrated", rating=None),
    ]
    df = make_dataframe(spark, TILL_ROWS, delivery)
    for load_name in ("first", "resent"):
        append_new_sales(df, store, store, load_name)
    report = repair.reload_quarantine(store, store, "repair")
    append_new_sales(df, store, store, "resent-after-the-repair")

    assert report == LoadReport(
        "repair", new_orders=2, known_sales=2, differing_sales=1
    )
    assert collect_sorted_rows(store.read(ORDER), "invoice") == [
        ("100-10-1000",),
        ("twice",),
        ("twice",),
    ]
    assert [store.read(table).count() for table in QUARANTINE_TABLES] == [1, 0]
    assert collect_sorted_rows(
        store.read(RELEASED_ROWS), "outcome", "city", "quantity"
    ) == [
        ("already stored", "Aston", 2),
        ("differs from stored", None, 3),
        *[("loaded", "Aston", 2)] * 2,
    ]
