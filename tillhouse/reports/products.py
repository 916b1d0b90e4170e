"""Product reports: product line growth, best sellers, ABC classification and margins."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import NET, money_sum, ratio
from tillhouse.functions.times import iso_year, month_key, utc_day
from tillhouse.operators.ranking import first_per_group, with_running_totals
from tillhouse.plans.facts import filter_valid_till_rows
from tillhouse.reports.measures import revenue
from tillhouse.schema import AMOUNT, AMOUNT_SUM
from tillhouse.sources.scratch import materialize

# Cumulative revenue percentage cutoff for each class; the remaining products are class C.
ABC_THRESHOLDS = {"A": 80, "B": 95}

_VALID_COST_PATTERN = r"\A[0-9]{1,16}(\.[0-9]{1,4})?\z"


def weekly_growth(sales_df: DataFrame) -> DataFrame:
    """Calculate each product line's revenue, week-over-week growth and rank per ISO week."""
    previous_week_window = (
        Window.partitionBy("productline_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("revenue"))
    previous_revenue = F.zeroifnull(F.sum("revenue").over(previous_week_window)).cast(
        AMOUNT_SUM
    )
    return (
        sales_df.groupBy("productline_id", F.trunc("date", "week").alias("week_start"))
        .agg(revenue())
        .withColumn("previous_revenue", previous_revenue)
        .select(
            "productline_id",
            "week_start",
            iso_year("week_start").alias("year"),
            F.weekofyear("week_start").alias("week_number"),
            "revenue",
            "previous_revenue",
            ratio("revenue", "previous_revenue").alias("growth_factor"),
            F.rank().over(rank_window).alias("revenue_rank"),
        )
    )


def best_sellers(
    sales_df: DataFrame, product_lines_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each branch's ``top_n`` products by revenue, with their share of branch revenue."""
    product_totals_df = materialize(
        sales_df.groupBy("branch_id", "product_id", "productline_id", "unitprice").agg(
            F.sum("quantity").alias("units"), revenue()
        )
    )
    branch_totals_df = product_totals_df.groupBy("branch_id").agg(
        money_sum("revenue").alias("branch_revenue")
    )
    return (
        first_per_group(
            product_totals_df, ["branch_id"], [F.desc("revenue"), "product_id"], top_n
        )
        .join(branch_totals_df, "branch_id")
        .join(product_lines_df, "productline_id", "left")
        .select(
            *(
                "branch_id",
                "place",
                "product_id",
                "productline",
                "unitprice",
                "units",
                "revenue",
            ),
            ratio("revenue", "branch_revenue").alias("share"),
        )
    )


def abc_classes(sales_df: DataFrame) -> DataFrame:
    """Rank products by revenue and classify each by the cumulative share of those ranked higher."""
    product_totals_df = sales_df.groupBy("product_id").agg(
        revenue(), F.lit(1).alias("products"), F.lit("all").alias("assortment")
    )
    ranked_df = with_running_totals(
        product_totals_df,
        ["assortment"],
        [F.desc("revenue"), "product_id"],
        ["revenue", "products"],
    )
    # Reduce decimal precision so multiplication preserves scale and the comparisons stay exact.
    preceding_revenue_sql = "CAST(running_revenue - revenue AS decimal(34,4))"
    total_revenue_sql = "CAST(all_revenue AS decimal(34,4))"
    when_clauses = " ".join(
        f"WHEN 100 * {preceding_revenue_sql} < {threshold} * {total_revenue_sql} THEN '{abc_class}'"
        for abc_class, threshold in ABC_THRESHOLDS.items()
    )
    return ranked_df.select(
        "product_id",
        "revenue",
        F.col("running_products").alias("place"),
        ratio("running_revenue", "all_revenue").alias("cumulative_share"),
        F.expr(f"CASE {when_clauses} ELSE 'C' END AS abc_class"),
    )


def monthly_margins(till_df: DataFrame, run_date: date) -> DataFrame:
    """Calculate monthly gross income and margin per product line for sales with a parseable cost.

    Uses the raw till rows because the warehouse does not store the cost of goods sold.
    """
    cost = F.when(F.col("cogs").rlike(_VALID_COST_PATTERN), F.col("cogs").cast(AMOUNT))
    # Subtracting two maximum-precision decimals would lose one digit of scale.
    gross_income = F.expr("CAST(net AS decimal(37,4)) - CAST(cost AS decimal(37,4))")
    return (
        filter_valid_till_rows(till_df, run_date)
        .withColumn("cost", cost)
        .groupBy("productline", month_key(utc_day()).alias("month"))
        .agg(
            F.count("*").alias("sale_count"),
            F.count("cost").alias("costed"),
            money_sum(f"IF(cost IS NULL, NULL, {NET})").alias("net"),
            money_sum("cost").alias("cost"),
        )
        .withColumn("gross_income", gross_income)
        .withColumn("margin", ratio("gross_income", "net"))
    )
