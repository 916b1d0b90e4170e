"""Imputation of fields often missing from point-of-sale data: rating and customer type.

Orders with identical features are aggregated into one weighted row before training, so the training
set is bounded by the number of category combinations rather than the number of orders.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import iso_weekday, utc_day, utc_hour
from tillhouse.plans.dimensions import HIGHEST_RATING, LOWEST_RATING
from tillhouse.schema import CUSTOMER, ORDER, PRODUCT
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import Source

RATING_FEATURES = ("branch_id", "productline_id", "customertype_id", "hour")
CUSTOMER_TYPE_FEATURES = ("paymenttype_id", "quantity_band", "day_part", "weekend")

# Regularization strength: each rating effect is shrunk as if this many extra orders showed none.
_PRIOR_ORDERS = 15

# Margin, in standard errors, by which a customer type must outnumber the current one to replace it.
_MIN_LEAD = 3


def build_order_features(source: Source) -> DataFrame:
    """Inner join orders to customers and add the derived features for both models."""
    return (
        source.read(ORDER)
        .join(source.read(CUSTOMER), "customer_id")
        .withColumn("hour", utc_hour())
        .select(
            "*",
            F.expr("hour DIV 3 AS day_part"),
            (iso_weekday(utc_day()) > 5).cast("int").alias("weekend"),
            F.expr(
                "IF(quantity > 0, floor(2 * log2(least(quantity, 16))), -1) AS quantity_band"
            ),
        )
    )


def with_product_line(orders: DataFrame, source: Source) -> DataFrame:
    """Add ``productline_id``, which is null for orders with no matching product."""
    return orders.join(source.read(PRODUCT).drop("unitprice"), "product_id", "left")


def predict_ratings(train_df: DataFrame, orders: DataFrame) -> DataFrame:
    """Add a ``predicted`` rating by ridge regression on branch, product line, customer type and hour."""
    with scratch_scope(train_df.sparkSession):
        weighted_df = materialize(
            train_df.groupBy(*RATING_FEATURES).agg(
                F.avg(F.col("rating").cast("double")).alias("label"),
                F.count("*").alias("weight"),
            )
        )
        order_count = weighted_df.agg(F.sum("weight")).first()[0]
        if not order_count:
            return orders.withColumn(
                "predicted", F.lit((LOWEST_RATING + HIGHEST_RATING) / 2)
            )
        model = _fit_ridge(weighted_df, order_count)
    clamp_expr = f"greatest({LOWEST_RATING}, least({HIGHEST_RATING}, prediction))"
    return model.transform(orders).select(
        *orders.columns, F.expr(clamp_expr).alias("predicted")
    )


def predict_customer_types(train_df: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``predicted_id``, the customer type predicted from payment type, quantity and sale time.

    The prediction starts as the overall most frequent type. Training orders are then grouped by one
    more feature at a time, and a group's most frequent type replaces the prediction only if its
    lead is statistically significant. Uninformative features leave the prediction unchanged.
    """
    features = CUSTOMER_TYPE_FEATURES
    class_counts = materialize(
        train_df.groupBy("customertype_id", *features)
        .count()
        .rollup("customertype_id", *features)
        .agg(
            (len(features) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("count").alias("orders"),
        )
        .filter("depth >= 0")
        .groupBy("depth", *features)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(customertype_id, orders))) AS votes"
            ),
            F.expr(
                "min(struct(-orders, customertype_id)).customertype_id AS commonest"
            ),
        )
    )
    majority_class = class_counts.filter("depth = 0").agg(F.min("commonest")).scalar()
    predictions = orders.withColumn("predicted_id", majority_class)

    candidate_votes, current_votes = (
        f"coalesce(votes[{name}], 0)" for name in ("commonest", "predicted_id")
    )
    is_significant = f"{candidate_votes} - {current_votes} > {_MIN_LEAD} * sqrt({candidate_votes} + {current_votes})"
    for depth in range(1, len(features) + 1):
        join_keys = list(features[:depth])
        group_votes = class_counts.filter(f"depth = {depth}").select(
            *join_keys, "votes", "commonest"
        )
        predictions = predictions.join(group_votes, join_keys, "left").selectExpr(
            *orders.columns,
            f"IF({is_significant}, commonest, predicted_id) AS predicted_id",
        )
    return predictions


def _fit_ridge(weighted_df: DataFrame, order_count: int) -> PipelineModel:
    """Fit ridge regression on one-hot features; null and unseen values share an extra category."""
    index_cols = [f"{name}_index" for name in RATING_FEATURES]
    vector_cols = [f"{name}_vector" for name in RATING_FEATURES]
    penalty = _PRIOR_ORDERS / order_count
    stages = [
        StringIndexer(
            inputCols=list(RATING_FEATURES), outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols, dropLast=False),
        VectorAssembler(inputCols=vector_cols, outputCol="features"),
        LinearRegression(weightCol="weight", regParam=penalty, standardization=False),
    ]
    return Pipeline(stages=stages).fit(weighted_df)
