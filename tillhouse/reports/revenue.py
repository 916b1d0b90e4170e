"""Revenue reports by location, payment type and sale amount."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum, ratio
from tillhouse.functions.times import month_key
from tillhouse.operators.frames import literal_rows, union_all
from tillhouse.operators.ranking import nearest_rank_percentile, with_running_totals
from tillhouse.reports.measures import revenue, sale_count
from tillhouse.schema import COUNT


def rollup_revenue_by_location(
    sales_df: DataFrame, cities_df: DataFrame, product_lines_df: DataFrame
) -> DataFrame:
    """Roll up sales from city, branch and product line (``level`` 3) to the grand total (0)."""
    amount_cols = ("net", "tax", "revenue")
    aggregated_df = (
        sales_df.groupBy("city_id", "branch", "productline_id")
        .agg(
            sale_count(),
            F.sum("quantity").alias("units"),
            money_sum("salesprice").alias("net"),
            money_sum("tax").alias("tax"),
            revenue(),
        )
        .join(cities_df, "city_id", "left")
        .join(product_lines_df, "productline_id", "left")
    )
    # A rollup of empty input has no grand total. Add a zero-count placeholder row to force one,
    # then filter out the placeholder's other levels.
    placeholder_df = literal_rows(
        sales_df.sparkSession, {"sale_count": COUNT, "units": COUNT}, [(0, 0)]
    )
    group_cols = ("city", "branch", "productline")
    return (
        union_all([aggregated_df, placeholder_df])
        .rollup(*group_cols)
        .agg(
            (len(group_cols) - F.bit_count(F.grouping_id())).alias("level"),
            *(F.sum(name).alias(name) for name in ("sale_count", "units")),
            *(money_sum(name).alias(name) for name in amount_cols),
        )
        .filter("sale_count > 0 OR level = 0")
        .select("level", *group_cols, "sale_count", "units", *amount_cols)
    )


def calculate_payment_shares(sales_df: DataFrame) -> DataFrame:
    """Calculate each payment type's share of monthly branch revenue and flag the top types."""
    branch_month_window = Window.partitionBy("branch_id", "month")
    return (
        sales_df.groupBy("branch_id", month_key("date").alias("month"), "paymenttype")
        .agg(sale_count(), revenue())
        .select(
            "*",
            ratio("revenue", F.sum("revenue").over(branch_month_window)).alias("share"),
            (F.col("revenue") == F.max("revenue").over(branch_month_window)).alias(
                "is_top"
            ),
        )
    )


def calculate_sale_percentiles(sales_df: DataFrame) -> DataFrame:
    """Calculate exact percentiles of sale totals per branch and the revenue share above p90."""
    frequencies_df = sales_df.groupBy("branch_id", "total").agg(
        F.count("*").alias("sales")
    )
    above_p90_sql = "100 * (running_sales - sales) >= 90 * all_sales"
    revenue_sql = "total * CAST(sales AS decimal(17,0))"
    return (
        with_running_totals(frequencies_df, ["branch_id"], ["total"], ["sales"])
        .groupBy("branch_id")
        .agg(
            F.sum("sales").alias("sale_count"),
            *(
                nearest_rank_percentile("total", "sales", k).alias(f"p{k}")
                for k in (25, 50, 90, 99)
            ),
            ratio(
                money_sum(f"IF({above_p90_sql}, {revenue_sql}, 0)"),
                money_sum(revenue_sql),
            ).alias("top_share"),
        )
    )
