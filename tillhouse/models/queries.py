"""Entry points that run the models on a data folder. The period's last two weeks are the test set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import is_in_period
from tillhouse.models import assortment, day_effects, forecast, imputation, inspection
from tillhouse.periods import CLOSING_DATE, TRADING_PERIOD, Period
from tillhouse.plans.dimensions import CUSTOMERS
from tillhouse.plans.facts import valid_sales
from tillhouse.schema import ORDER, PRODUCT
from tillhouse.sources.folders import DataFolder

HOLDOUT_DAYS = 14


def forecast_branch_orders(
    spark: SparkSession, data_dir: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Return each branch's forecast, baseline and actual order counts for the held-out days."""
    orders = DataFolder(spark, data_dir).read(ORDER)
    return forecast.forecast_orders(orders, *period.split_off(HOLDOUT_DAYS))


def predict_rating(
    spark: SparkSession, data_dir: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Return the predicted and actual rating for each held-out order."""
    source = DataFolder(spark, data_dir)
    orders = imputation.with_product_line(
        CUSTOMERS.accepted(imputation.build_order_features(source)), source
    )
    predictions = imputation.predict_ratings(*_split_train_holdout(orders, period))
    return predictions.select("order_id", "rating", "predicted")


def predict_customer_type(
    spark: SparkSession, data_dir: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Return the predicted and actual customer type for each held-out order."""
    orders = imputation.build_order_features(DataFolder(spark, data_dir))
    predictions = imputation.predict_customer_types(
        *_split_train_holdout(orders, period)
    )
    return predictions.select("order_id", "customertype_id", "predicted_id")


def fit_branch_day_effects(
    spark: SparkSession, data_dir: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Compare daily order counts with those expected from branch size and chain-wide day effects."""
    return day_effects.estimate_expected_orders(
        DataFolder(spark, data_dir).read(ORDER), period
    )


def segment_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the branches into four segments by product line mix."""
    source = DataFolder(spark, data_dir)
    return assortment.cluster_branches(source.read(ORDER), source.read(PRODUCT))


def derive_quantity_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum plausible quantity per product line."""
    source = DataFolder(spark, data_dir)
    return assortment.compute_quantity_limits(source.read(ORDER), source.read(PRODUCT))


def sample_orders_for_audit(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of up to 50 orders per branch."""
    return inspection.draw_audit_sample(
        DataFolder(spark, data_dir).read(ORDER), seed=seed
    )


def score_suspicious_orders(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return the orders that pass all validation rules, ranked by anomaly score."""
    return inspection.rank_by_anomaly_score(
        valid_sales(DataFolder(spark, data_dir), run_date)
    )


def _split_train_holdout(orders: DataFrame, period: Period) -> list[DataFrame]:
    return [
        orders.filter(is_in_period(subperiod))
        for subperiod in period.split_off(HOLDOUT_DAYS)
    ]
