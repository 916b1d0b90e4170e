"""Entry points that run the normalised store's jobs against a data directory.

The input directory is read-only. Each query writes to a new store in the session's shared folder.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.audits.store import build_load_health_report
from tillhouse.functions.times import date_key, utc_day
from tillhouse.operators.frames import union_all
from tillhouse.operators.parallel import map_parallel, run_parallel
from tillhouse.periods import CLOSING_DATE
from tillhouse.plans import deliveries, intake, maintenance, repair
from tillhouse.plans.handover import hand_over
from tillhouse.plans.keying import add_parents
from tillhouse.plans.normalize import load_files, load_rows, start_load
from tillhouse.plans.sequences import advance_sequences, read_reservations
from tillhouse.plans.star import load_star
from tillhouse.plans.views import (
    ORDER_DETAIL_COLUMNS,
    denormalize_orders,
    read_with_lookup_names,
)
from tillhouse.schema import (
    BRANCH,
    CUSTOMER,
    INCOMPLETE_ROWS,
    RETAINED_COLUMNS,
    LOOKUP_TABLES,
    NORMALIZED_TABLES,
    ORDER,
    PRODUCT,
    QUARANTINE_TABLES,
    TILL_ROWS,
    UNDATED_ROWS,
    Table,
)
from tillhouse.sources.database import configured_or_embedded_database
from tillhouse.sources.folders import DataFolder, FolderStore
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.till_files import read_till_files

_LOAD_NAME = "delivery"


def extract_till_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the till files into typed rows, replacing malformed values with null."""
    return read_till_files(spark, DataFolder(spark, data_dir).till_files())


def quarantine_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows with missing values to CSV for analysis and return them."""
    quarantine = FolderStore.new(spark, "quarantine")
    return intake.validate_completeness(
        _read_till_rows(spark, data_dir), quarantine, _LOAD_NAME
    ).incomplete


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that pass the null checks and are ready for normalisation."""
    return intake.filter_complete_rows(_read_till_rows(spark, data_dir)).select(
        *RETAINED_COLUMNS
    )


def parse_sale_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete row's sale timestamp and date key, and quarantine parse failures."""
    parsed_df = intake.with_sale_time(clean_sales(spark, data_dir))
    FolderStore.new(spark, "quarantine").append(
        UNDATED_ROWS, parsed_df.filter("dt IS NULL"), _LOAD_NAME
    )
    date_key_col = date_key(utc_day()).alias("date_key")
    return parsed_df.select("invoice", "sale_date", "sale_time", "dt", date_key_col)


def quarantine_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both quarantine tables to CSV and read them back, with the name in ``quarantine``."""
    quarantine = FolderStore.new(spark, "quarantine")
    with scratch_scope(spark):
        delivery = intake.stage_delivery(_read_till_rows(spark, data_dir))
        intake.quarantine_invalid_rows(quarantine, delivery, _LOAD_NAME)
    return union_all(
        quarantine.read(table).select(
            F.lit(table.name).alias("quarantine"), *RETAINED_COLUMNS
        )
        for table in QUARANTINE_TABLES
    )


def subtract_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate till rows against earlier deliveries."""
    return intake.drop_resent(_read_till_rows(spark, data_dir))


def repair_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incomplete rows repaired by deriving a missing city or tax."""
    source = DataFolder(spark, data_dir)
    incomplete_df = intake.incomplete_rows(source.read(TILL_ROWS))
    return repair.repair_quarantine(
        incomplete_df, source, FolderStore.new(spark, "quarantine")
    )


def repair_sale_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undated rows whose ``dt`` can be parsed with a fallback date or time format."""
    undated_df = intake.undated_rows(_read_till_rows(spark, data_dir))
    with_originals_df = undated_df.selectExpr(
        "*", "sale_date AS sent_date", "sale_time AS sent_time"
    )
    repaired_df = intake.filter_dated_rows(repair.standardize_times(with_originals_df))
    return repaired_df.select("invoice", "sent_date", "sent_time", "dt")


def reload_repaired_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate both quarantine tables, load the repairable rows, and return their orders."""
    till_df = _read_till_rows(spark, data_dir)
    store = _copy_store(spark, data_dir)
    run_parallel(
        spark,
        lambda: store.append(INCOMPLETE_ROWS, intake.incomplete_rows(till_df)),
        lambda: store.append(UNDATED_ROWS, intake.undated_rows(till_df)),
    )
    repair.reload_quarantine(store, store, _LOAD_NAME)
    return denormalize_orders(store, store.read_load(ORDER, _LOAD_NAME)).select(
        "order_id", *ORDER_DETAIL_COLUMNS
    )


def normalize_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery's five lookup tables as rows of ``lookup``, ``value`` and ``id``."""
    store = _build_store_with_parents(spark, data_dir, *LOOKUP_TABLES)
    return union_all(
        store.read(table).selectExpr(
            f"'{name}' AS lookup", f"{name} AS value", f"{table.id} AS id"
        )
        for table in LOOKUP_TABLES
        for name in table.natural_key
    )


def normalize_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery's branches, deduplicated by name and city."""
    return _read_keyed_values(
        _build_store_with_parents(spark, data_dir, BRANCH), BRANCH
    )


def normalize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery's products, deduplicated by product line and price."""
    return _read_keyed_values(
        _build_store_with_parents(spark, data_dir, PRODUCT), PRODUCT
    )


def normalize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery's customers, deduplicated by customer type, gender and rating."""
    return _read_keyed_values(
        _build_store_with_parents(spark, data_dir, CUSTOMER), CUSTOMER
    )


def load_normalized_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the till files into an empty store and return the denormalised orders."""
    store = FolderStore.new(spark, "store")
    quarantine = FolderStore.new(spark, "quarantine")
    load_files(DataFolder(spark, data_dir).till_files(), store, quarantine, _LOAD_NAME)
    return denormalize_orders(store, store.read(ORDER)).select(
        "order_id", *ORDER_DETAIL_COLUMNS
    )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load before it writes orders, resume it, and report on its eleven outputs."""
    till_df = _read_till_rows(spark, data_dir)
    interrupted_store = FolderStore.new(spark, "store")
    start_load(till_df, interrupted_store, interrupted_store, _LOAD_NAME)
    resumed_store = FolderStore(spark, interrupted_store.root)
    load_rows(till_df, resumed_store, resumed_store, _LOAD_NAME)
    return build_load_health_report(resumed_store, resumed_store)


def advance_key_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the next available id for each normalised table."""
    return advance_sequences(_copy_store(spark, data_dir))


def continue_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the delivery's new products and return all products; new ones have null ``stored_id``."""
    store = _copy_store(spark, data_dir)
    with scratch_scope(spark):
        add_parents(store, clean_sales(spark, data_dir), [PRODUCT], _LOAD_NAME)
    (stored_id,) = _preexisting_id_columns(store, PRODUCT)
    columns = ["product_id", stored_id.alias("stored_id"), *PRODUCT.natural_key]
    return read_with_lookup_names(store, PRODUCT).select(*columns)


def append_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery and return its new orders with the ids of any pre-existing parents."""
    store = _copy_store(spark, data_dir)
    deliveries.append_new_sales(
        _read_till_rows(spark, data_dir), store, store, _LOAD_NAME
    )
    new_orders_df = denormalize_orders(store, store.read_load(ORDER, _LOAD_NAME))
    return new_orders_df.select(
        "order_id",
        *ORDER_DETAIL_COLUMNS,
        *_preexisting_id_columns(store, *ORDER.parents),
    )


def upsert_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery and return all orders, each labelled with its merge ``action``."""
    store = _copy_store(spark, data_dir)
    deliveries.merge_corrections(
        _read_till_rows(spark, data_dir), store, store, _LOAD_NAME
    )
    corrected_df = store.read(deliveries.ORDER_CORRECTIONS).selectExpr(
        "order_id", "true AS corrected"
    )
    action = F.when(F.isnull("stored_order_id"), "inserted").when(
        F.col("corrected"), "updated"
    )
    return (
        store.read(ORDER)
        .select(
            "order_id",
            *_preexisting_id_columns(store, ORDER),
            "invoice",
            "dt",
            "quantity",
            "tax",
        )
        .join(corrected_df, "order_id", "left")
        .withColumn("action", action.otherwise("kept"))
        .drop("corrected")
    )


def cascade_product_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate products and return the orders whose product id changed."""
    return maintenance.merge_duplicate_products(_copy_store(spark, data_dir))


def remove_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete duplicate orders loaded under new ids from both the store and its star schema."""
    store = _copy_store(spark, data_dir)
    load_star(store, store, CLOSING_DATE)
    removed_df = maintenance.remove_double_loads(store, store)
    return removed_df.select(
        "order_id", "kept_order_id", "invoice", "dt", "quantity", "tax"
    )


def purge_unreferenced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete parent rows that no order references and return the outcome for each parent row."""
    return maintenance.purge_unused_parents(_copy_store(spark, data_dir))


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store to a database with key constraints, read it back, and return its orders."""
    store = FolderStore.new(spark, "read-back")
    with configured_or_embedded_database(spark) as database:
        database.create_tables(NORMALIZED_TABLES)
        hand_over(
            DataFolder(spark, data_dir), database, withheld=store, load=_LOAD_NAME
        )
        map_parallel(
            spark,
            lambda table: store.append(table, database.read(table)),
            NORMALIZED_TABLES,
        )
    return store.read(ORDER)


def _read_till_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read(TILL_ROWS)


def _copy_store(spark: SparkSession, data_dir: str) -> FolderStore:
    return FolderStore.copy_of(DataFolder(spark, data_dir), "store")


def _build_store_with_parents(
    spark: SparkSession, data_dir: str, *tables: Table
) -> FolderStore:
    store = FolderStore.new(spark, "store")
    with scratch_scope(spark):
        add_parents(store, clean_sales(spark, data_dir), tables, _LOAD_NAME)
    return store


def _read_keyed_values(store: FolderStore, table: Table) -> DataFrame:
    return read_with_lookup_names(store, table).select(
        table.id, *table.references, *table.natural_key
    )


def _preexisting_id_columns(store: FolderStore, *tables: Table) -> list[Column]:
    """Build ``stored_x_id`` per table: the id if the row predates the latest load, else null."""
    reservations = read_reservations(store)
    first_new_ids = {
        table.id: reservations[table.flat_name].first_id for table in tables
    }
    return [
        F.expr(f"IF({id_col} < {first_new_id}, {id_col}, NULL) AS stored_{id_col}")
        for id_col, first_new_id in first_new_ids.items()
    ]
