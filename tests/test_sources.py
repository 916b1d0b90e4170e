import gzip
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.support import (
    FORCE_SHUFFLE_CONF,
    make_dataframe,
    order,
    get_query_plan,
    collect_sorted_rows,
    settings,
    make_till_row,
    write_data_folder,
)
from tillhouse.errors import ConfigurationError, InputError
from tillhouse.schema import (
    BRANCH,
    CITY,
    RETAINED_COLUMNS,
    ORDER,
    TILL_HEADER,
    TILL_LINES,
    UNDATED_ROWS,
    Table,
)
from tillhouse.sources.database import DatabaseSettings, DatabaseStore
from tillhouse.sources.folders import DataFolder, FolderStore
from tillhouse.sources.scratch import materialize, new_scratch_path, scratch_scope
from tillhouse.sources.till_files import (
    fingerprint_delivery,
    read_till_files,
    restore_till_files,
)
from tillhouse.streaming import loads, runner


@pytest.fixture(params=["store", "database"])
def any_store(request):
    backend = request.getfixturevalue(request.param)
    if request.param == "database":
        backend.create_tables([CITY])
    return backend


def test_malformed_field_becomes_null_without_affecting_other_fields(spark, tmp_path):
    # Synthetic lines with deliberately malformed fields.
    lines = [
        "other,names",
        '1," A, b ",,"",man,Tea,74.699,7.5,26.14155,x,1/5/2019,13:08,cash,x,x,x,9.15,extra',
        "   ",
        "2,North,Aston",
    ]
    (tmp_path / "till.csv.gz").write_bytes(gzip.compress("\r\n".join(lines).encode()))
    assert collect_sorted_rows(read_till_files(spark, str(tmp_path))) == [
        (
            *(
                "1",
                " A, b ",
                None,
                None,
                "man",
                "Tea",
                Decimal("74.70"),
                None,
                Decimal("26.1416"),
            ),
            *("1/5/2019", "13:08", "cash", Decimal("9.2")),
        ),
        ("2", "North", "Aston", *[None] * 10),
    ]


def test_batch_and_stream_skip_only_first_line_and_empty_or_space_only_lines(
    spark, store, tmp_path
):
    # Synthetic files with a blank first line, a tab-only line, very wide lines and a second header.
    files = {
        "blank.csv": ["", "first sale", "\t", "  ", "", "wide" + ",x" * 300_000],
        "again.csv": [TILL_HEADER, TILL_HEADER, '"quoted, wide"' + ',""' * 300_000],
        "long.csv": ["0", *map(str, range(12_000))],
        "empty.csv": [],
    }
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, lines in files.items():
        (landing_dir / name).write_text("\n".join(lines))
    invoices = [
        "first sale",
        "\t",
        "wide",
        "Invoice ID",
        "quoted, wide",
        *map(str, range(12_000)),
    ]
    expected = sorted((invoice,) for invoice in invoices)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "25k"}):
        assert (
            collect_sorted_rows(read_till_files(spark, str(landing_dir)), "invoice")
            == expected
        )
    runner.start(loads.ingest_files(), str(landing_dir), store).awaitTermination()
    assert (
        collect_sorted_rows(store.read(loads.INCOMPLETE_ARRIVALS), "invoice")
        == expected
    )
    assert "Exchange" not in get_query_plan(read_till_files(spark, str(landing_dir)))


def test_missing_input_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="absent"):
        read_till_files(spark, str(tmp_path / "absent"))
    with pytest.raises(InputError, match="nds_order"):
        DataFolder(spark, str(tmp_path)).read(ORDER)


def test_archived_lines_are_restored_unchanged(spark, tmp_path):
    # Synthetic lines with content that a CSV writer would usually quote, escape or trim.
    texts = [
        '"a,b",c',
        'a"b',
        " padded ",
        "#1",
        "back\\slash\\",
        '""',
        "\0a",
        "null",
        "🛒",
    ]
    lines = [
        (7, line_no, text)
        for line_no, text in enumerate(["old header", *texts], start=1)
    ]
    restore_till_files(
        make_dataframe(spark, TILL_LINES, lines).coalesce(1), str(tmp_path / "out")
    )

    (part_file,) = (tmp_path / "out").glob("part-*")
    assert part_file.read_bytes().decode() == "\n".join([TILL_HEADER, *texts, ""])


def test_large_archived_file_is_restored_as_part_files_with_headers(spark, tmp_path):
    lines_df = spark.range(1, 26, 1, 3).selectExpr(
        "7 AS file_id", "id AS line_no", "string(id) line"
    )
    with settings(
        spark,
        {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"} | FORCE_SHUFFLE_CONF,
    ):
        restore_till_files(lines_df, str(tmp_path / "out"), by_file=True)

    part_files = (tmp_path / "out" / "file_id=7").glob("part-*")
    assert [path.read_text().splitlines()[0] for path in part_files] == [
        TILL_HEADER
    ] * 3
    invoices = collect_sorted_rows(
        read_till_files(spark, str(tmp_path / "out")), "invoice"
    )
    assert invoices == sorted((str(line_no),) for line_no in range(2, 26))


def test_delivery_fingerprint_changes_when_file_changes(spark, tmp_path):
    (tmp_path / "till.csv").write_text("a\n")
    original_fingerprint = fingerprint_delivery(spark, str(tmp_path))
    assert fingerprint_delivery(spark, str(tmp_path)) == original_fingerprint
    (tmp_path / "till.csv").write_text("a\nb\n")
    assert fingerprint_delivery(spark, str(tmp_path)) != original_fingerprint


def test_append_is_idempotent_per_load_and_resolves_columns_by_name(spark, any_store):
    df = make_dataframe(spark, CITY, [(0, "Aston")]).selectExpr(
        "city", "1 AS surplus", "city_id"
    )
    assert not any_store.exists(CITY)
    any_store.append(CITY, df, "first")
    any_store.append(CITY, df, "first")
    any_store.append(CITY, make_dataframe(spark, CITY, [(1, "Aston ")]), "second")
    assert collect_sorted_rows(any_store.read(CITY)) == [(0, "Aston"), (1, "Aston ")]
    assert any_store.has_load(CITY, "first") and not any_store.has_load(CITY, "third")


def test_replace_accepts_dataframe_read_from_same_table(spark, any_store):
    any_store.append(
        CITY, make_dataframe(spark, CITY, [(0, "Aston"), (1, "Brill")]), "first"
    )
    any_store.replace(CITY, any_store.read(CITY).filter("city_id = 1"))
    any_store.append(CITY, make_dataframe(spark, CITY, [(2, "Cole")]))
    assert collect_sorted_rows(any_store.read(CITY)) == [(1, "Brill"), (2, "Cole")]
    assert any_store.has_load(CITY, "first")


def test_last_write_wins_per_key(spark, any_store):
    def make_city_df(*rows):
        return make_dataframe(spark, CITY, rows)

    any_store.append(CITY, make_city_df((0, "Aston"), (1, "Brill"), (2, "Cole")))
    any_store.upsert(CITY, make_city_df((0, "Old Aston"), (3, "Dunn")), "first")
    any_store.delete(CITY, make_city_df((1, None), (3, None)))
    any_store.upsert(CITY, make_city_df((0, "New Aston")))
    any_store.append(CITY, make_city_df((1, "New Brill")))
    any_store.upsert(CITY, make_city_df((0, "Old Aston"), (3, "Dunn")), "first")
    assert collect_sorted_rows(any_store.read(CITY)) == [
        (0, "New Aston"),
        (1, "New Brill"),
        (2, "Cole"),
    ]


def test_failed_write_commits_no_rows(spark, any_store):
    df = spark.range(0, 100, 1, 4).selectExpr("id AS city_id", "string(id) AS city")
    failing_df = df.withColumn(
        "city", F.expr("IF(city_id = 99, raise_error('lost'), city)")
    )
    with pytest.raises(Exception, match="lost"):
        any_store.append(CITY, failing_df, "load")
    assert not any_store.exists(CITY)
    any_store.append(CITY, df, "load")
    assert any_store.read(CITY).count() == 100


def test_uncommitted_part_files_are_ignored(spark, store):
    writer = make_dataframe(spark, CITY, [(0, "Aston")]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        f"{store.location(CITY)}/part=000001-append-load"
    )
    store.append(
        CITY, make_dataframe(spark, CITY, [(0, "Aston"), (1, "Brill")]), "load"
    )
    assert collect_sorted_rows(store.read(CITY)) == [(0, "Aston"), (1, "Brill")]


def test_load_name_with_path_traversal_is_rejected(spark, store):
    with pytest.raises(ValueError):
        store.append(CITY, CITY.empty(spark), "../elsewhere")


def test_writes_to_store_copy_do_not_modify_base(spark, tmp_path):
    base = DataFolder(spark, write_data_folder(tmp_path, {CITY: [(0, "Aston")]}))
    store_copy = FolderStore.copy_of(base, "test")
    store_copy.append(CITY, make_dataframe(spark, CITY, [(1, "Brill")]))
    assert collect_sorted_rows(store_copy.read(CITY)) == [(0, "Aston"), (1, "Brill")]
    store_copy.replace(CITY, CITY.empty(spark))
    assert (store_copy.read(CITY).count(), base.read(CITY).count()) == (0, 1)


def test_csv_tables_round_trip_edge_case_strings(spark, store):
    texts = [
        None,
        "",
        " padded ",
        'a,"b"\\',
        "two\nlines",
        "#1",
        "null",
        "🛒",
        "ends\r",
    ]
    df = make_dataframe(
        spark, UNDATED_ROWS, [make_till_row(invoice=text, city=text) for text in texts]
    )
    store.append(UNDATED_ROWS, df)
    assert collect_sorted_rows(store.read(UNDATED_ROWS)) == collect_sorted_rows(df)
    part_file = next(Path(store.location(UNDATED_ROWS)).rglob("part-*.csv"))
    assert part_file.read_text().splitlines()[0] == ",".join(RETAINED_COLUMNS)


def test_database_preserves_values_and_deduplicates_retried_task_rows(spark, database):
    table = Table("test.order", ORDER.types, key=ORDER.key)
    orders = [
        order(-1, invoice=" Mixed 🛒 ", tax=Decimal("9999999999999999.9999")),
        order(2**40, invoice="", dt=datetime(2019, 3, 10, 2, 30, 0, 123456)),
    ]
    database.create_tables([table])
    database.append(table, make_dataframe(spark, table, orders + orders[:1]))
    assert collect_sorted_rows(database.read(table)) == collect_sorted_rows(
        make_dataframe(spark, table, orders)
    )
    assert database.read(table).rdd.getNumPartitions() == database.settings.connections


def test_database_rejects_entire_write_on_key_constraint_violation(spark, database):
    database.create_tables([CITY, BRANCH])
    database.append(CITY, make_dataframe(spark, CITY, [(0, "Aston")]))
    for rows in (
        [(0, 0, "North"), (1, 9, "Orphan")],
        [(0, 0, "North"), (0, 0, "Twin")],
    ):
        with pytest.raises(Py4JJavaError, match="constraint"):
            database.append(BRANCH, make_dataframe(spark, BRANCH, rows), "load")
    assert not database.exists(BRANCH)


def test_database_settings_load_from_session_and_hide_password_in_repr(spark):
    with pytest.raises(ConfigurationError):
        DatabaseSettings.from_session(spark)
    # Dummy URL and credentials for this test.
    jdbc_options = {
        "url": "jdbc:postgresql://db.invalid/shop",
        "user": "etl",
        "password": "made-up",
    }
    with settings(
        spark,
        {f"spark.tillhouse.jdbc.{key}": value for key, value in jdbc_options.items()},
    ):
        db_settings = DatabaseSettings.from_session(spark)
    assert {"url": db_settings.url, **db_settings.properties} == jdbc_options
    assert "made-up" not in repr(db_settings)


def test_connection_uses_configured_jdbc_driver(spark, database):
    def connect(driver_class: str) -> None:
        db_settings = replace(database.settings, properties={"driver": driver_class})
        DatabaseStore(spark, db_settings).create_tables([CITY])

    with pytest.raises(ConfigurationError, match="org.example.Absent"):
        connect("org.example.Absent")
    connect("org.apache.derby.iapi.jdbc.AutoloadedDriver")
    assert database.read(CITY).isEmpty()


def test_scratch_scope_removes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.exists() and unscoped_df.count() == 3


def test_scratch_path_requires_shared_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "test")
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert new_scratch_path(configured_session, "test").startswith("hdfs:///shared/")
