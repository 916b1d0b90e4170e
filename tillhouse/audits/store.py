"""Audits of the normalized store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.audits.constraints import build_duplicate_key_report
from tillhouse.functions.times import is_in_period, utc_day
from tillhouse.operators.frames import literal_rows, union_all
from tillhouse.operators.joins import join_alike
from tillhouse.operators.references import find_parents
from tillhouse.operators.rules import passes_all_rules
from tillhouse.periods import Period
from tillhouse.schema import (
    BRANCH,
    COUNT,
    CUSTOMER,
    LOOKUP_TABLES,
    NORMALIZED_TABLES,
    ORDER,
    PRODUCT,
    QUARANTINE_TABLES,
    TEXT,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Source

# Columns that should uniquely identify a row in each table, apart from its surrogate ID.
BUSINESS_KEYS = {
    **{table: table.natural_key for table in LOOKUP_TABLES},
    BRANCH: ("branch",),
    PRODUCT: ("productline_id", "unitprice"),
    CUSTOMER: ("gender_id", "customertype_id", "rating"),
    ORDER: ("invoice",),
}


def count_duplicate_keys(store: Source) -> DataFrame:
    """Run ``build_duplicate_key_report`` on the primary and business keys of all nine tables."""
    return build_duplicate_key_report(
        store, {table: (table.key, key) for table, key in BUSINESS_KEYS.items()}
    )


def build_load_health_report(store: Source, quarantine: Source) -> DataFrame:
    """Count rows in each output table of a load, plus distinct IDs and orphans for store tables."""
    dfs_by_table = {
        table: quarantine.read(table).selectExpr("1 AS count")
        for table in QUARANTINE_TABLES
    }
    for table in NORMALIZED_TABLES:
        parent_dfs = {parent: store.read(parent) for parent in table.parents}
        joined_df, rules = find_parents(store.read(table), table, parent_dfs)
        dfs_by_table[table] = joined_df.select(
            F.lit(1).alias("count"),
            F.col(table.id).alias("id"),
            (~passes_all_rules(rules)).alias("orphan"),
        )
    labeled_dfs = (
        df.withColumn("table_name", F.lit(table.name))
        for table, df in dfs_by_table.items()
    )
    zero_counts = [(table.name, bool(table.key), 0) for table in dfs_by_table]
    schema = {"table_name": TEXT, "keyed": "boolean", "count": COUNT}
    return (
        union_all([*labeled_dfs, literal_rows(store.spark, schema, zero_counts)])
        .groupBy("table_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.when(F.max("keyed"), F.count_distinct("id")).alias("distinct_ids"),
            F.when(F.max("keyed"), F.count_if("orphan")).alias("dangling"),
        )
    )


def find_duplicate_invoices(orders_df: DataFrame) -> DataFrame:
    """Find duplicate invoices: ``repeat`` if all their orders are the same sale, else ``clash``.

    Invoice numbers are counted first, so only the few duplicates need a full-row comparison.
    """
    duplicate_invoices_df = (
        orders_df.groupBy("invoice").count().filter("count > 1").select("invoice")
    )
    return (
        join_alike(
            orders_df, materialize(duplicate_invoices_df), ["invoice"], "left_semi"
        )
        .groupBy(*ORDER.value_columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("invoice")
        .agg(
            F.sum("copies").alias("order_count"),
            F.count("*").alias("distinct_sales"),
            F.count_distinct("branch_id").alias("branch_count"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
        .withColumn("kind", F.expr("IF(distinct_sales = 1, 'repeat', 'clash')"))
    )


def find_order_date_gaps(store: Source, period: Period) -> DataFrame:
    """Find every gap of consecutive days without orders in ``period``, per stored branch.

    A gap ends the day before the next order date. The day after the period is added as a sentinel
    to close any trailing gap.
    """
    branches_df = store.read(BRANCH).select("branch_id", "branch")
    order_dates_df = (
        store.read(ORDER)
        .filter(is_in_period(period))
        .select("branch_id", utc_day().alias("date"))
    )
    sentinel_dates_df = branches_df.select(
        "branch_id", F.lit(period.day_after).alias("date")
    )
    previous_date = F.lag("date").over(Window.partitionBy("branch_id").orderBy("date"))
    return (
        order_dates_df.union(sentinel_dates_df)
        .distinct()
        .select(
            "branch_id",
            F.coalesce(F.date_add(previous_date, 1), F.lit(period.first)).alias(
                "first_day"
            ),
            F.date_sub("date", 1).alias("last_day"),
        )
        .withColumn("day_count", F.expr("datediff(last_day, first_day) + 1"))
        .filter("day_count > 0")
        .join(branches_df, "branch_id")
    )
