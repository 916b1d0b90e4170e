"""Sketches of the orders: distinct counts, quantiles, frequent products and invoice membership."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import month_key, utc_day
from tillhouse.operators.bloom import FILTER_TYPES, build_filter, probe_filter
from tillhouse.operators.frames import literal_rows, union_all
from tillhouse.schema import COUNT, ID, Table
from tillhouse.sources.folders import FolderStore
from tillhouse.sources.store import Source

DISTINCT_SKETCHES = Table(
    "summary.distinct_sketches",
    {
        "branch_id": ID,
        "month": "int",
        "order_count": COUNT,
        "invoices": "binary",
        "products": "binary",
    },
)
INVOICE_FILTER = Table("summary.invoice_filter", FILTER_TYPES, key=("block",))

_SKETCHED_COLUMNS = {"invoices": "invoice", "products": "product_id"}

# HyperLogLog with 2^13 registers: at most 8 kB, and a standard error near 1%.
_REGISTER_BITS = 13

# Number of per-partition frequency sketches that one task merges before the final aggregation.
_FAN_IN = 512


def add_distinct_sketches(
    store: FolderStore, orders_df: DataFrame, load_id: str
) -> None:
    """Append HyperLogLog sketches of the orders' invoices and products per branch and month.

    Sketches from separate loads merge losslessly, so only new orders need to be sketched.
    """
    sketch_aggs = (
        F.hll_sketch_agg(F.xxhash64(column), _REGISTER_BITS).alias(name)
        for name, column in _SKETCHED_COLUMNS.items()
    )
    by_branch_month = orders_df.groupBy(
        "branch_id", month_key(utc_day()).alias("month")
    )
    sketches_df = by_branch_month.agg(F.count("*").alias("order_count"), *sketch_aggs)
    store.append(DISTINCT_SKETCHES, sketches_df, load_id)


def estimate_distinct_counts(store: Source) -> DataFrame:
    """Roll up the stored sketches into distinct counts per branch and month, per branch and overall."""
    # A rollup of empty input has no grand total. A placeholder row forces one and is then dropped.
    placeholder_df = literal_rows(store.spark, {"order_count": COUNT}, [(0,)])
    return (
        union_all([store.read(DISTINCT_SKETCHES), placeholder_df])
        .rollup("branch_id", "month")
        .agg(
            F.grouping("branch_id").alias("is_overall"),
            F.sum("order_count").alias("order_count"),
            *map(_hll_union_estimate, _SKETCHED_COLUMNS),
        )
        .filter("order_count > 0 OR is_overall = 1")
        .drop("is_overall")
    )


def estimate_total_quantiles(
    sales_df: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate sale total quantiles per product line, within the relative ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    accuracy = math.ceil(1 / rank_error)
    quantiles = F.percentile_approx(
        F.col("total").cast("double"), probabilities, accuracy
    )
    estimates = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "quantiles"))
    return (
        sales_df.groupBy("productline_id")
        .agg(F.count("*").alias("sale_count"), quantiles.alias("quantiles"))
        .select("*", estimates.alias("pct", "estimate"))
        .select("productline_id", "pct", "sale_count", "estimate")
    )


def estimate_frequent_products(
    orders_df: DataFrame, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find products with at least ``min_share`` of all orders, using a fixed-size sketch per task.

    Each estimate is within ``error`` times the total order count, regardless of row order. There
    are therefore no false negatives, and no reported share is below ``min_share - 2 * error``.
    """
    max_items_tracked = math.ceil(4 / error)
    top_k = min(max_items_tracked, math.ceil(1 / (min_share - 2 * error)))
    return (
        orders_df.withColumn(
            "task_group", F.expr(f"spark_partition_id() DIV {_FAN_IN}")
        )
        .groupBy("task_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(product_id, {max_items_tracked}) AS sketch"
            ),
            F.count("*").alias("orders"),
        )
        # Without a grouping key, a task with no input would have to emit an empty sketch and fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("orders").alias("all_orders"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "all_orders")
        .toDF("product_id", "estimate", "all_orders")
        .filter(F.col("estimate") >= F.col("all_orders") * (min_share - error))
    )


def store_invoice_filter(store: FolderStore, orders_df: DataFrame) -> None:
    """Store a Bloom filter of the orders' invoices, for screening later deliveries."""
    store.replace(INVOICE_FILTER, build_filter(orders_df, "invoice"))


def screen_invoices(store: Source, delivery_df: DataFrame) -> DataFrame:
    """Probe the Bloom filter for each invoice; a false ``maybe_stored`` means definitely new."""
    by_invoice = delivery_df.filter("invoice IS NOT NULL").groupBy("invoice")
    invoice_counts_df = by_invoice.agg(F.count("*").alias("row_count"))
    return probe_filter(
        invoice_counts_df, "invoice", store.read(INVOICE_FILTER), "maybe_stored"
    )


def _hll_union_estimate(sketch: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, True)).alias(sketch)
