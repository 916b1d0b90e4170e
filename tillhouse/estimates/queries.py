"""Entry points for running the approximate queries on a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.estimates import summaries
from tillhouse.periods import CLOSING_DATE
from tillhouse.plans.facts import valid_sales
from tillhouse.schema import ORDER, TILL_ROWS
from tillhouse.sources.folders import DataFolder, FolderStore


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoices and products per branch and month, with totals, from sketches."""
    store = FolderStore.new(spark, "summaries")
    summaries.add_distinct_sketches(
        store, DataFolder(spark, data_dir).read(ORDER), "orders"
    )
    return summaries.estimate_distinct_counts(store)


def approx_total_quantiles(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Estimate quantiles of the sale total per product line."""
    return summaries.estimate_total_quantiles(
        valid_sales(DataFolder(spark, data_dir), run_date)
    )


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least half a percent of all orders."""
    return summaries.estimate_frequent_products(DataFolder(spark, data_dir).read(ORDER))


def approx_known_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming invoices against a persisted Bloom filter of those already in the store."""
    source = DataFolder(spark, data_dir)
    store = FolderStore.new(spark, "summaries")
    summaries.store_invoice_filter(store, source.read(ORDER))
    return summaries.screen_invoices(store, source.read(TILL_ROWS))
