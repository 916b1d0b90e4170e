"""Audit queries that run on a data directory as of the trading period's closing date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import constraints, delivery, names, star, store
from tillhouse.periods import CLOSING_DATE, TRADING_PERIOD, Period
from tillhouse.schema import (
    NORMALIZED_TABLES,
    ORDER,
    STAR_TABLES,
    TILL_LINES,
    TILL_ROWS,
)
from tillhouse.sources.folders import DataFolder, FolderStore


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivery's missing values per column."""
    return delivery.count_missing_values(DataFolder(spark, data_dir).read(TILL_ROWS))


def audit_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered strings and amounts that exceed the warehouse's column limits."""
    return delivery.count_oversized_values(DataFolder(spark, data_dir).read(TILL_ROWS))


def audit_stated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incorrect till-reported totals and taxes per branch."""
    return delivery.count_total_mismatches(DataFolder(spark, data_dir).read(TILL_ROWS))


def audit_till_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each till file's header and count its blank, malformed and resent lines."""
    return delivery.profile_till_files(DataFolder(spark, data_dir).read(TILL_LINES))


def reconcile_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered sales with stored orders per day."""
    source = DataFolder(spark, data_dir)
    return delivery.reconcile_sales(source.read(TILL_ROWS), source.read(ORDER))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival latency per branch, to show how long a day must stay open for late data."""
    return delivery.compute_arrival_latency(DataFolder(spark, data_dir).read(TILL_ROWS))


def audit_new_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names that the delivery would add to the store, with any stored variants."""
    source = DataFolder(spark, data_dir)
    return names.find_new_names(source.read(TILL_ROWS), source)


def audit_branch_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branch names that would map to more than one city after loading the delivery."""
    source = DataFolder(spark, data_dir)
    return names.find_city_conflicts(source.read(TILL_ROWS), source)


def group_branch_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each branch name in the delivery to its canonical spelling."""
    return names.cluster_branch_spellings(DataFolder(spark, data_dir).read(TILL_ROWS))


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates in the store's IDs, names and natural keys."""
    return store.count_duplicate_keys(DataFolder(spark, data_dir))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save orphan rows and count violations of the store's eight foreign keys."""
    audit_store = FolderStore.new(spark, "audit")
    return constraints.build_foreign_key_report(
        DataFolder(spark, data_dir), NORMALIZED_TABLES, audit_store
    )


def audit_invoice_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices stored more than once, classified as duplicate loads or conflicting sales."""
    return store.find_duplicate_invoices(DataFolder(spark, data_dir).read(ORDER))


def missing_branch_days(
    spark: SparkSession, data_dir: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Find date ranges in which a branch has no orders, indicating a closure or lost deliveries."""
    return store.find_order_date_gaps(DataFolder(spark, data_dir), period)


def reject_reason_counts(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Count failures per branch and rule, and the orders recoverable by fixing that rule alone."""
    return star.count_reject_reasons(DataFolder(spark, data_dir), run_date)


def audit_star_references(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Count otherwise valid orders that would violate each of the fact table's five foreign keys."""
    return star.count_unresolved_keys(
        DataFolder(spark, data_dir), run_date, TRADING_PERIOD
    )


def audit_conservation(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return row counts and control totals to verify each input row reaches exactly one output."""
    source = DataFolder(spark, data_dir)
    return star.reconcile_control_totals(source.read(TILL_ROWS), source, run_date)
