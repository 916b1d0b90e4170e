"""Daily order forecasts per branch."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import date_key, iso_weekday
from tillhouse.operators.days import fill_missing_days
from tillhouse.periods import HOLIDAYS, Period
from tillhouse.reports.trade import count_daily_orders

LEVEL_DAYS = 28

# Weekly seasonality is applied only with enough history to observe every weekday twice.
_PATTERN_DAYS = 14


def forecast_orders(
    orders: DataFrame,
    train_period: Period,
    horizon: Period,
    holidays: Sequence[int] = HOLIDAYS,
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` order counts per branch and day of the horizon.

    The ``baseline`` is the branch's mean over the last four training weeks. The forecast scales it
    by the branch's weekly seasonality, estimated from non-holiday days since it opened. Seasonality
    is shrunk by the fraction attributable to noise, so a small branch stays near its baseline.
    """
    full_period = Period(train_period.first, horizon.last)
    counts = fill_missing_days(
        count_daily_orders(orders, full_period),
        ["branch_id"],
        full_period,
        ["order_count"],
    )
    branch_window = Window.partitionBy("branch_id")
    weekday_window = Window.partitionBy("branch_id", "weekday")
    day = F.col("date")
    order_count = F.col("order_count")

    is_history = day <= train_period.last
    opening_day = F.min(F.when(is_history & (order_count > 0), day)).over(branch_window)
    is_recent = is_history & (day > train_period.last - timedelta(days=LEVEL_DAYS))
    is_regular_day = (
        is_history
        & (day >= F.col("opening_day"))
        & ~date_key("date").isin(list(holidays))
    )
    weekday_effect = F.when(
        F.isnotnull("sample"), F.expr("pow(weekday_mean - overall_mean, 2)")
    )

    noise_ratio = "try_divide(try_divide(unexplained, samples - 7), explained / 6)"
    seasonal_weight = (
        f"IF(samples < {_PATTERN_DAYS}, 0, greatest(0, 1 - {noise_ratio}))"
    )
    lift = "coalesce(try_divide(weekday_mean, overall_mean) - 1, 0)"
    return (
        counts.withColumns({"weekday": iso_weekday("date"), "opening_day": opening_day})
        .withColumn("sample", F.when(is_regular_day, order_count))
        .withColumns(
            {
                "baseline": F.avg(F.when(is_recent, order_count)).over(branch_window),
                "samples": F.count("sample").over(branch_window),
                "overall_mean": F.avg("sample").over(branch_window),
                "weekday_mean": F.avg("sample").over(weekday_window),
            }
        )
        .withColumns(
            {
                "explained": F.sum(weekday_effect).over(branch_window),
                "unexplained": F.sum(F.expr("pow(sample - weekday_mean, 2)")).over(
                    branch_window
                ),
            }
        )
        .filter(F.isnotnull("opening_day") & (day >= horizon.first))
        .select(
            "branch_id",
            date_key("date").alias("date_key"),
            order_count.alias("actual"),
            "baseline",
            F.expr(f"baseline * (1 + {seasonal_weight} * {lift}) AS forecast"),
        )
    )
