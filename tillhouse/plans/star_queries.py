"""Star schema jobs, run on a data folder as of the trading period's closing date.

The folder is never modified. Each query writes to a new store in the session's shared folder.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.audits.delivery import is_valid_header
from tillhouse.functions.money import money_sum
from tillhouse.functions.times import date_key, utc_day
from tillhouse.operators.days import split_at_days
from tillhouse.operators.frames import union_all
from tillhouse.operators.parallel import map_parallel
from tillhouse.operators.rules import filter_invalid_rows
from tillhouse.periods import CLOSING_DATE, TRADING_PERIOD
from tillhouse.plans import calendar, deliveries, history
from tillhouse.plans.dimensions import (
    BRANCHES,
    CUSTOMERS,
    PAYMENT_TYPES,
    PRODUCTS,
    Dimension,
    load_dimension,
)
from tillhouse.plans.facts import order_rules, resolve_stored_orders
from tillhouse.plans.handover import publish_star, withheld_table
from tillhouse.plans.star import (
    add_sales,
    fact_details,
    load_star,
    replay_rejects,
    restate_orders,
)
from tillhouse.plans.warehouse import Warehouse, build_star, table_summary
from tillhouse.plans.withdrawal import withdraw_files
from tillhouse.schema import (
    DIM_CALENDAR,
    DIM_PRODUCT,
    FACT_ORDER,
    ORDER,
    REJECTED_ORDER,
    STAR_TABLES,
    TILL_LINES,
    TILL_ROWS,
)
from tillhouse.sources.database import configured_or_embedded_database
from tillhouse.sources.folders import DataFolder, FolderStore
from tillhouse.sources.scratch import materialize, new_scratch_path
from tillhouse.sources.till_files import restore_till_files

_MEASURES = ("dt", "invoice", "unitprice", "quantity", "salesprice", "tax", "total")
_ATTRIBUTES = (
    "branch",
    "city",
    "gender",
    "customertype",
    "rating",
    "productline",
    "paymenttype",
)


def load_star_schema(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Build the star schema from the normalised store; return facts with dimension attributes."""
    star = FolderStore.new(spark, "star")
    load_star(DataFolder(spark, data_dir), star, run_date)
    return fact_details(star).select(*FACT_ORDER.references, *_MEASURES, *_ATTRIBUTES)


def run_warehouse_end_to_end(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Run the full pipeline from till files to star schema, and summarise each output table."""
    return _build_warehouse(DataFolder(spark, data_dir), run_date).summary()


def withdraw_loaded_files(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Load all till files, roll back those with an invalid header, and compare table totals."""
    data = DataFolder(spark, data_dir)
    warehouse = _build_warehouse(data, run_date)
    lines = data.read(TILL_LINES)
    before = warehouse.summary().toDF("table_name", "rows_before", "revenue_before")

    invalid_files_path = new_scratch_path(spark, "till-files")
    valid_file_ids = lines.filter(is_valid_header()).select("file_id")
    restore_till_files(
        lines.join(valid_file_ids, "file_id", "left_anti"), invalid_files_path
    )
    withdraw_files(warehouse, invalid_files_path)
    after = warehouse.summary().toDF("table_name", "rows_after", "revenue_after")
    return before.join(after, "table_name").select(
        "table_name", "rows_before", "rows_after", "revenue_before", "revenue_after"
    )


def run_nightly_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = CLOSING_DATE + timedelta(days=1),
) -> DataFrame:
    """Load the delivery into the previous day's star schema, and count the changes per day."""
    data = DataFolder(spark, data_dir)
    store = FolderStore.copy_of(data, "store")
    star = FolderStore.new(spark, "star")
    build_star(store, star, run_date - timedelta(days=1))
    old_facts = star.read(FACT_ORDER)
    Warehouse(store, store, star).run_nightly(
        data.read(TILL_ROWS), "delivery", run_date
    )

    new_orders = store.read_load(ORDER, "delivery").selectExpr(
        "order_id", "true AS is_new"
    )
    facts = star.read(FACT_ORDER).join(new_orders, "order_id", "left")
    rejects = star.read(REJECTED_ORDER).select(date_key(utc_day()).alias("date_key"))
    flagged_dfs = [
        star.read(DIM_CALENDAR).selectExpr("id AS date_key", "true AS is_day"),
        old_facts.selectExpr("date_key", "true AS was_fact"),
        facts.selectExpr("date_key", "true AS is_fact", "is_new", "total"),
        rejects.selectExpr("date_key", "true AS is_rejected"),
    ]
    return (
        union_all(flagged_dfs)
        .groupBy("date_key")
        .agg(
            (F.count("is_day") > 0).alias("in_calendar"),
            F.count("was_fact").alias("old_facts"),
            (F.count("is_fact") - F.count("was_fact") - F.count("is_new")).alias(
                "promoted"
            ),
            F.count("is_new").alias("new_facts"),
            F.count("is_rejected").alias("rejected"),
            money_sum("total").alias("revenue"),
        )
    )


def publish_star_to_database(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Publish the star schema to a database with enforced constraints; count the loaded rows."""
    star = FolderStore.new(spark, "star")
    published = FolderStore.new(spark, "read-back")
    with configured_or_embedded_database(spark) as database:
        database.create_tables(
            STAR_TABLES, without_nulls=(FACT_ORDER, *FACT_ORDER.parents)
        )
        build_star(DataFolder(spark, data_dir), star, run_date, extend_calendar=True)
        publish_star(star, database, withheld=star, load="star")
        map_parallel(
            spark,
            lambda table: published.append(table, database.read(table)),
            STAR_TABLES,
        )

    withheld = union_all(
        star.read(withheld_table(table)).select(F.lit(table.name).alias("table_name"))
        for table in STAR_TABLES
    )
    return (
        table_summary(dict.fromkeys(STAR_TABLES, published))
        .join(withheld.groupBy("table_name").count(), "table_name", "left")
        .select(
            "table_name",
            "row_count",
            F.zeroifnull("count").alias("withheld"),
            "revenue",
        )
    )


def dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch dimension."""
    return _build_star_with_dimension(spark, data_dir, BRANCHES).read(BRANCHES.table)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension plus the customers ``rejected`` for an invalid rating."""
    return _read_members_and_rejects(
        _build_star_with_dimension(spark, data_dir, CUSTOMERS), CUSTOMERS
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension plus the products ``rejected`` for an invalid price."""
    return _read_members_and_rejects(
        _build_star_with_dimension(spark, data_dir, PRODUCTS), PRODUCTS
    )


def dim_paymenttype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment type dimension with the number of orders referencing each row."""
    members = _build_star_with_dimension(spark, data_dir, PAYMENT_TYPES).read(
        PAYMENT_TYPES.table
    )
    counts = DataFolder(spark, data_dir).read(ORDER).groupBy("paymenttype_id").count()
    order_count = F.zeroifnull("count").alias("order_count")
    return members.join(counts, "paymenttype_id", "left").select(
        *members.columns, order_count
    )


def rejected_orders(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return the orders rejected from the fact table, with their amounts and all failed rules."""
    star = FolderStore.new(spark, "star")
    orders = resolve_stored_orders(DataFolder(spark, data_dir))
    star.append(REJECTED_ORDER, filter_invalid_rows(orders, order_rules(run_date)))
    return star.read(REJECTED_ORDER).select("order_id", *_MEASURES, "reasons")


def order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order's date key and computed amounts, before validation."""
    orders = resolve_stored_orders(DataFolder(spark, data_dir))
    return orders.select("order_id", "date_key", "salesprice", "total")


def dim_calendar(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return the full calendar dimension, covering all orders that are not future-dated."""
    days = calendar.order_days(DataFolder(spark, data_dir).read(ORDER), run_date)
    return _build_calendar(spark, days)


def extend_calendar(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Extend the calendar to cover the order dates, and return it with daily order counts."""
    days = materialize(
        calendar.order_days(DataFolder(spark, data_dir).read(ORDER), run_date)
    )
    is_added = ~F.col("date").between(TRADING_PERIOD.first, TRADING_PERIOD.last)
    return (
        _build_calendar(spark, days)
        .join(days, "date", "left")
        .select(
            *("id", "date", "day", "week_number", "month", "year"),
            is_added.alias("added"),
            F.zeroifnull("order_count").alias("order_count"),
        )
    )


def refresh_star_incrementally(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Load sales before the period's last month, append that month, and aggregate by product."""
    data = DataFolder(spark, data_dir)
    star = FolderStore.new(spark, "star")
    last_month = TRADING_PERIOD.month_starts()[-1]
    add_sales(data, star, run_date, before=last_month)
    initial_products = star.read(DIM_PRODUCT).selectExpr("id", "1 AS first_load")
    add_sales(data, star, run_date, since=last_month)

    totals = (
        star.read(FACT_ORDER)
        .groupBy(F.col("product_key").alias("id"))
        .agg(F.count("*").alias("fact_count"), money_sum("total").alias("revenue"))
    )
    return (
        star.read(DIM_PRODUCT)
        .join(initial_products, "id", "left")
        .join(totals, "id", "left")
        .fillna({"first_load": 2})
        .selectExpr(
            "product_id", "id AS product_key", "first_load", "fact_count", "revenue"
        )
    )


def replay_rejected_orders(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Load as of the start of the period's last month, replay rejects, and return daily counts."""
    star = FolderStore.new(spark, "star")
    load_star(DataFolder(spark, data_dir), star, TRADING_PERIOD.month_starts()[-1])
    initial_facts = star.read(FACT_ORDER)
    replay_rejects(star, run_date)

    rejects = star.read(REJECTED_ORDER).select(date_key(utc_day()).alias("date_key"))
    flagged_dfs = [
        initial_facts.selectExpr("date_key", "true AS was_fact"),
        star.read(FACT_ORDER).selectExpr("date_key", "true AS is_fact", "total"),
        rejects.selectExpr("date_key", "true AS is_rejected"),
    ]
    return (
        union_all(flagged_dfs)
        .groupBy("date_key")
        .agg(
            F.count("was_fact").alias("first_facts"),
            (F.count("is_fact") - F.count("was_fact")).alias("promoted"),
            F.count("is_rejected").alias("still_rejected"),
            money_sum("total").alias("revenue"),
        )
    )


def restate_corrected_orders(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Apply a delivery's corrections to a loaded star schema; return each order's target table."""
    data = DataFolder(spark, data_dir)
    star = FolderStore.new(spark, "star")
    store = FolderStore.copy_of(data, "store")
    load_star(store, star, run_date)
    deliveries.merge_corrections(data.read(TILL_ROWS), store, store, "delivery")
    corrections = store.read(deliveries.ORDER_CORRECTIONS)
    restate_orders(store, star, corrections, run_date)

    order_targets = union_all(
        star.read(table).selectExpr(
            "order_id", f"'{target}' AS target", "quantity", "tax", "total"
        )
        for table, target in ((FACT_ORDER, "fact"), (REJECTED_ORDER, "rejected"))
    )
    return order_targets.join(
        corrections.select("order_id", "old_quantity", "old_tax"), "order_id"
    )


def restate_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily branch totals after merging till rows in monthly batches by ``received_at``."""
    store = FolderStore.new(spark, "mart")
    df = DataFolder(spark, data_dir).read(TILL_ROWS)
    batches = split_at_days(df, "received_at", TRADING_PERIOD.month_starts()[1:])
    for batch_number, batch in enumerate(batches, start=1):
        history.restate_daily_totals(store, batch, batch_number)
    return store.read(history.DAILY_TOTALS)


def branch_city_history(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return the SCD Type 2 branch dimension, which tracks each branch's city over time."""
    star = FolderStore.new(spark, "star")
    df = DataFolder(spark, data_dir).read(TILL_ROWS)
    star.replace(history.BRANCH_VERSIONS, history.build_branch_versions(df, run_date))
    return star.read(history.BRANCH_VERSIONS)


def city_sales_as_of(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return monthly sales per city, by both the branch's city at sale time and its current one."""
    versions = branch_city_history(spark, data_dir, run_date)
    return history.sales_by_city(
        DataFolder(spark, data_dir).read(TILL_ROWS), versions, run_date
    )


def _build_warehouse(data: DataFolder, run_date: date) -> Warehouse:
    stores = (
        FolderStore.new(data.spark, name) for name in ("quarantine", "store", "star")
    )
    warehouse = Warehouse(*stores)
    warehouse.run(data.till_files(), run_date)
    return warehouse


def _build_star_with_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> FolderStore:
    star = FolderStore.new(spark, "star")
    load_dimension(DataFolder(spark, data_dir), star, dimension)
    return star


def _read_members_and_rejects(star: FolderStore, dimension: Dimension) -> DataFrame:
    return union_all(
        star.read(table).withColumn("rejected", F.lit(table is dimension.rejects))
        for table in (dimension.table, dimension.rejects)
    )


def _build_calendar(spark: SparkSession, days: DataFrame) -> DataFrame:
    star = FolderStore.new(spark, "star")
    calendar.load_calendar(star)
    calendar.cover_days(star, days)
    return star.read(DIM_CALENDAR)
