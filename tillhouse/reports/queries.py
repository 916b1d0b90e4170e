"""Run reports on a data directory's valid sales as of the trading period's closing date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.periods import CLOSING_DATE, TRADING_PERIOD, Period
from tillhouse.plans.facts import valid_sales
from tillhouse.reports import customers, dashboards, products, revenue, trade
from tillhouse.schema import CITY, CUSTOMERTYPE, GENDER, ORDER, PRODUCTLINE, TILL_ROWS
from tillhouse.sources.folders import DataFolder, FolderStore


def daily_branch_sales(
    spark: SparkSession, data_dir: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Return daily revenue per branch, with a running total and a seven-day moving average."""
    return trade.calculate_daily_sales(
        valid_sales(DataFolder(spark, data_dir), period.day_after), period
    )


def hourly_traffic(
    spark: SparkSession, data_dir: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Return each branch's sales by weekday and hour, for staff planning."""
    return trade.calculate_hourly_traffic(
        valid_sales(DataFolder(spark, data_dir), period.day_after), period
    )


def holiday_uplift(
    spark: SparkSession, data_dir: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Compare each branch's mean daily revenue on holidays, weekends and workdays."""
    return trade.calculate_holiday_effect(
        valid_sales(DataFolder(spark, data_dir), period.day_after), period
    )


def unusual_branch_days(
    spark: SparkSession, data_dir: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Return daily order counts per branch, flagging outliers against the weekday's median."""
    return trade.detect_daily_order_anomalies(
        DataFolder(spark, data_dir).read(ORDER), period
    )


def revenue_rollup(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return units, net sales, tax and revenue by city, branch and product line, with subtotals."""
    source = DataFolder(spark, data_dir)
    sales_df = valid_sales(source, run_date)
    return revenue.rollup_revenue_by_location(
        sales_df, source.read(CITY), source.read(PRODUCTLINE)
    )


def payment_mix(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return each branch's monthly revenue broken down by payment type."""
    return revenue.calculate_payment_shares(
        valid_sales(DataFolder(spark, data_dir), run_date)
    )


def sale_total_percentiles(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return exact percentiles of sale totals per branch."""
    return revenue.calculate_sale_percentiles(
        valid_sales(DataFolder(spark, data_dir), run_date)
    )


def weekly_productline_growth(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return each product line's weekly revenue, growth and rank."""
    return products.weekly_growth(valid_sales(DataFolder(spark, data_dir), run_date))


def top_products_per_branch(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return each branch's top ten products by revenue."""
    source = DataFolder(spark, data_dir)
    return products.best_sellers(
        valid_sales(source, run_date), source.read(PRODUCTLINE)
    )


def product_abc_classes(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.abc_classes(valid_sales(DataFolder(spark, data_dir), run_date))


def productline_margins(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return monthly gross income and margin per product line, using the tills' cost of goods."""
    return products.monthly_margins(
        DataFolder(spark, data_dir).read(TILL_ROWS), run_date
    )


def customer_segment_cube(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return a cube of spending and ratings by gender, customer type and payment type."""
    source = DataFolder(spark, data_dir)
    sales_df = valid_sales(source, run_date)
    return customers.segment_cube(
        sales_df, source.read(GENDER), source.read(CUSTOMERTYPE)
    )


def rating_scorecard(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Compare customer ratings per branch and product line with the line's chain-wide mean."""
    return customers.scorecard(valid_sales(DataFolder(spark, data_dir), run_date))
