"""Branch sales reports by date, hour and day type."""

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum, ratio
from tillhouse.functions.times import (
    date_key,
    classify_day,
    is_in_period,
    iso_weekday,
    utc_day,
    utc_hour,
)
from tillhouse.operators.days import fill_missing_days
from tillhouse.periods import HOLIDAYS, Period
from tillhouse.reports.measures import revenue, sale_count

_DAY_TYPES = ("holiday", "weekend", "work_day")


def calculate_daily_sales(sales_df: DataFrame, period: Period) -> DataFrame:
    """Calculate branch revenue for every day, with a running total and seven-day moving average."""
    branch_cols = ["branch_id", "branch"]
    daily_df = (
        sales_df.filter(is_in_period(period))
        .groupBy(*branch_cols, "date")
        .agg(sale_count(), revenue())
    )
    cumulative_window = Window.partitionBy(*branch_cols).orderBy("date")
    seven_day_window = cumulative_window.rowsBetween(-6, Window.currentRow)
    return fill_missing_days(
        daily_df, branch_cols, period, ["sale_count", "revenue"]
    ).select(
        "branch_id",
        date_key("date").alias("date_key"),
        "branch",
        "sale_count",
        "revenue",
        F.sum("revenue").over(cumulative_window).alias("running_revenue"),
        ratio(
            F.sum("revenue").over(seven_day_window), F.count("*").over(seven_day_window)
        ).alias("week_average"),
    )


def calculate_hourly_traffic(sales_df: DataFrame, period: Period) -> DataFrame:
    """Aggregate sales by branch, ISO weekday and hour, flagging each weekday's ``peak`` hours."""
    weekday_counts = Counter(day.isoweekday() for day in period.days())
    weekday_count_col = F.element_at(
        F.lit([weekday_counts[weekday] for weekday in range(1, 8)]), F.col("day")
    )
    peak_sale_count = F.max("sale_count").over(Window.partitionBy("branch_id", "day"))
    return (
        sales_df.filter(is_in_period(period))
        .groupBy(
            "branch_id", iso_weekday("date").alias("day"), utc_hour().alias("hour")
        )
        .agg(sale_count(), revenue())
        .select(
            "*",
            ratio("sale_count", weekday_count_col).alias("sales_per_day"),
            (F.col("sale_count") == peak_sale_count).alias("peak"),
        )
    )


def calculate_holiday_effect(
    sales_df: DataFrame, period: Period, holidays: Sequence[int] = HOLIDAYS
) -> DataFrame:
    """Calculate each branch's mean daily revenue by day type and holiday uplift over other days."""
    day_counts = Counter(_classify_day(day, holidays) for day in period.days())
    non_holiday_mean = ratio(
        F.expr("weekend + work_day"),
        F.lit(day_counts["weekend"] + day_counts["work_day"]),
    )
    mean_cols = {
        f"{day_type}_mean": ratio(day_type, F.lit(day_counts[day_type]))
        for day_type in _DAY_TYPES
    }
    return (
        sales_df.filter(is_in_period(period))
        .withColumn("kind", classify_day("date", holidays))
        .groupBy("branch_id")
        .agg(
            *(
                money_sum(f"IF(kind = '{day_type}', total, NULL)").alias(day_type)
                for day_type in _DAY_TYPES
            )
        )
        .withColumns(mean_cols)
        .withColumn("uplift", ratio("holiday_mean", non_holiday_mean))
        .drop(*_DAY_TYPES)
    )


def count_daily_orders(orders_df: DataFrame, period: Period) -> DataFrame:
    """Return ``order_count`` per branch and ``date`` in the period, omitting days with no orders."""
    return (
        orders_df.filter(is_in_period(period))
        .groupBy("branch_id", utc_day().alias("date"))
        .agg(F.count("*").alias("order_count"))
    )


def detect_daily_order_anomalies(
    orders_df: DataFrame, period: Period, mad_multiplier: float = 5
) -> DataFrame:
    """Flag daily order counts that are outliers against the branch's median for that weekday.

    The threshold is a multiple of the median absolute deviation (MAD), which is robust to outliers.
    """
    branch_weekday_window = Window.partitionBy("branch_id", "weekday")
    deviation = F.col("order_count") - F.col("usual")
    threshold = F.greatest("spread", F.lit(1)) * mad_multiplier
    anomaly_label = F.when(deviation > threshold, "high").when(
        deviation < -threshold, "low"
    )
    return (
        fill_missing_days(
            count_daily_orders(orders_df, period),
            ["branch_id"],
            period,
            ["order_count"],
        )
        .withColumn("weekday", iso_weekday("date"))
        .withColumn("usual", F.median("order_count").over(branch_weekday_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(branch_weekday_window))
        .select(
            "branch_id",
            date_key("date").alias("date_key"),
            "order_count",
            "usual",
            "spread",
            anomaly_label.otherwise("normal").alias("verdict"),
        )
    )


def _classify_day(day: date, holidays: Sequence[int]) -> str:
    if int(f"{day:%Y%m%d}") in holidays:
        return "holiday"
    return "weekend" if day.isoweekday() > 5 else "work_day"
