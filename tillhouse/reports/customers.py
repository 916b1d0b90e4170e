"""Customer segment and rating reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum, ratio
from tillhouse.reports.measures import revenue, sale_count

LOW_RATING_THRESHOLD = 5


def segment_cube(
    sales_df: DataFrame, genders_df: DataFrame, customer_types_df: DataFrame
) -> DataFrame:
    """Aggregate spending and ratings by gender, customer type and payment type, with all subtotals.

    ``margin`` is the grouping id, a bitmask of the rolled-up columns: 4 for gender, 2 for customer
    type and 1 for payment type.
    """
    group_cols = ("gender", "customertype", "paymenttype")
    return (
        sales_df.groupBy("gender_id", "customertype_id", "paymenttype")
        .agg(sale_count(), revenue(), F.sum("rating").alias("points"))
        .join(genders_df, "gender_id", "left")
        .join(customer_types_df, "customertype_id", "left")
        .cube(*group_cols)
        .agg(
            F.grouping_id().cast("int").alias("margin"),
            F.sum("sale_count").alias("sale_count"),
            money_sum("revenue").alias("revenue"),
            F.sum("points").alias("points"),
        )
        .select(
            "margin",
            *group_cols,
            "sale_count",
            "revenue",
            ratio("revenue", "sale_count").alias("mean_total"),
            ratio("points", "sale_count").alias("mean_rating"),
        )
    )


def scorecard(sales_df: DataFrame) -> DataFrame:
    """Summarise ratings per branch and product line.

    ``rating_index`` is the mean rating divided by the product line's mean across all branches.
    There are fewer than 100 possible ratings, so the exact median is computed from frequencies.
    """
    product_line_window = Window.partitionBy("productline_id")
    product_line_mean = ratio(
        F.sum("points").over(product_line_window),
        F.sum("sale_count").over(product_line_window),
    )
    mean_rating = ratio("points", "sale_count")
    return (
        sales_df.groupBy("branch_id", "productline_id", "rating")
        .agg(F.count("*").alias("sales"))
        .groupBy("branch_id", "productline_id")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.expr("sum(rating * sales) AS points"),
            F.expr("percentile(rating, 0.5, sales) AS median_rating"),
            F.expr(f"sum(IF(rating < {LOW_RATING_THRESHOLD}, sales, 0)) AS low_sales"),
        )
        .select(
            "branch_id",
            "productline_id",
            "sale_count",
            mean_rating.alias("mean_rating"),
            "median_rating",
            ratio("low_sales", "sale_count").alias("low_share"),
            ratio(mean_rating, product_line_mean).alias("rating_index"),
        )
    )
