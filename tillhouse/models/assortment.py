"""Product mix models: branch segmentation and plausible quantity limits per product line."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.kmeans import cluster
from tillhouse.sources.scratch import materialize

_LIMITS_SCHEMA = (
    "productline_id bigint, rounds int, kept bigint, removed bigint,"
    " max_quantity int, mean_quantity double"
)


def cluster_branches(
    orders: DataFrame, products: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Cluster the branches by their profile: the share of their orders in each product line.

    Profiles are built from aggregated counts, so each has one value per product line regardless of
    branch size.
    """
    counts = materialize(
        orders.join(products, "product_id")
        .groupBy("branch_id", "productline_id")
        .count()
    )
    product_line_ids = counts.agg(
        F.sort_array(F.collect_set("productline_id"))
    ).scalar()
    profile_expr = "transform(lines, line -> coalesce(try_element_at(per_line, line), 0) / order_count)"
    profiles = materialize(
        counts.groupBy("branch_id")
        .agg(
            F.sum("count").alias("order_count"),
            F.expr(
                "map_from_entries(collect_list(struct(productline_id, count))) AS per_line"
            ),
        )
        .withColumn("lines", product_line_ids)
        .selectExpr("branch_id", "order_count", f"{profile_expr} AS profile")
    )
    return cluster(profiles, "profile", num_segments).selectExpr(
        "branch_id", "order_count", "cluster AS segment", "distance"
    )


def compute_quantity_limits(
    orders: DataFrame, products: DataFrame, max_stddevs: int = 3
) -> DataFrame:
    """Return quantity statistics per product line after iterative sigma clipping.

    Quantities more than ``max_stddevs`` standard deviations from the mean of the remaining ones are
    removed until no outliers are left. Clipping runs on a histogram, which stays small regardless
    of order volume: k distinct positive quantities sum to at least k * k / 2 units. Integer
    arithmetic keeps the outlier test exact.
    """

    def sigma_clip(group_key: tuple, histogram: pa.Table) -> pa.Table:
        bins = list(
            zip(histogram["quantity"].to_pylist(), histogram["count"].to_pylist())
        )
        total_orders = sum(count for _, count in bins)
        iterations = 0
        while True:
            n, total_units, sum_squares = (
                sum(count * q**power for q, count in bins) for power in range(3)
            )
            threshold = max_stddevs**2 * (n * sum_squares - total_units**2)
            inliers = [
                (q, count)
                for q, count in bins
                if (n * q - total_units) ** 2 <= threshold
            ]
            if len(inliers) == len(bins):
                break
            bins, iterations = inliers, iterations + 1
        return pa.table(
            {
                "productline_id": [group_key[0].as_py()],
                "rounds": pa.array([iterations], pa.int32()),
                "kept": [n],
                "removed": [total_orders - n],
                "max_quantity": pa.array([max(q for q, _ in bins)], pa.int32()),
                "mean_quantity": [total_units / n],
            }
        )

    valid_orders = orders.filter("quantity > 0").join(products, "product_id")
    histograms = valid_orders.groupBy("productline_id", "quantity").count()
    return histograms.groupBy("productline_id").applyInArrow(sigma_clip, _LIMITS_SCHEMA)
