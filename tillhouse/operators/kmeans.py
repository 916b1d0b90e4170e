"""k-means clustering with multiple initializations, run to convergence.

k-means is sensitive to initialization, and MLlib initializes only once. This module samples many
initializations (runs) from the full dataset and updates them all in each pass over the data. The
lowest-cost run then continues until convergence. Tasks pre-aggregate their points per run and
cluster, so only centres are collected to the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import ConvergenceError
from tillhouse.functions.arrays import number_array, squared_distance
from tillhouse.sources.scratch import temporary_table

_NUM_STARTS = 48
_SHARED_ITERATIONS = 5
_TOLERANCE = 1e-12
_MAX_ITERATIONS = 1000


def cluster(
    points_df: DataFrame, features_col: str, k: int, seed: int = 0
) -> DataFrame:
    """Add each point's zero-based ``cluster`` and its ``distance`` from the cluster centre.

    ``features_col`` must hold equal-length arrays. All ``k`` clusters are used if there are at
    least ``k`` distinct points.
    """
    with temporary_table(
        points_df.groupBy(F.col(features_col).alias("point")).count()
    ) as distinct_df:
        k = min(k, distinct_df.count())
        if not k:
            return points_df.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
        return _assign_clusters(
            points_df,
            features_col,
            _iterate_until_converged(
                distinct_df, _select_initial_centres(distinct_df, k, seed)
            ),
        )


def _assign_clusters(
    points_df: DataFrame, features_col: str, centres: np.ndarray
) -> DataFrame:
    centre_literals = F.array(*(number_array(centre, "double") for centre in centres))
    sq_distances = F.transform(
        centre_literals, lambda centre: squared_distance(features_col, centre)
    )
    return points_df.withColumn("_squares", sq_distances).selectExpr(
        *points_df.columns,
        "int(array_position(_squares, array_min(_squares))) - 1 AS cluster",
        "sqrt(array_min(_squares)) AS distance",
    )


def _select_initial_centres(points_df: DataFrame, k: int, seed: int) -> np.ndarray:
    run_centres = [[] for _ in range(_NUM_STARTS)]
    for centre_index in range(k):
        for run, point in _sample_next_centres(
            points_df, np.array(run_centres), (seed, centre_index)
        ):
            run_centres[run].append(point)
    for _ in range(_SHARED_ITERATIONS):
        run_centres, costs = _update_centres(points_df, np.array(run_centres))
    return run_centres[costs.argmin()]


def _iterate_until_converged(points_df: DataFrame, centres: np.ndarray) -> np.ndarray:
    for _ in range(_MAX_ITERATIONS):
        (new_centres,), _ = _update_centres(points_df, centres[None])
        if np.abs(new_centres - centres).max() <= _TOLERANCE:
            return centres
        centres = new_centres
    raise ConvergenceError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def _sample_next_centres(
    points_df: DataFrame, run_centres: np.ndarray, seed: tuple[int, ...]
) -> list:
    """Sample the next centre for each run using k-means++.

    Points are weighted by count times squared distance to the nearest existing centre. Each draws
    an exponential variate with its weight as the rate, and the smallest draw is selected.
    """
    salts = (
        np.random.default_rng(seed).integers(
            2**64, size=len(run_centres), dtype=np.uint64
        )
        | 1
    )

    def sample_candidate(
        run: int, vectors: np.ndarray, batch: pa.RecordBatch
    ) -> Iterator[dict]:
        sq_distances = [
            ((vectors - centre) ** 2).sum(axis=1) for centre in run_centres[run]
        ]
        weights = batch["count"].to_numpy() * (
            np.min(sq_distances, axis=0) if sq_distances else 1
        )
        uniform_draws = (
            batch["hash"].to_numpy().view(np.uint64) * salts[run] >> 12
        ) + 0.5
        priorities = weights / -np.log(uniform_draws / 2**52)
        yield {
            "start": run,
            "speed": priorities.max(),
            "point": vectors[priorities.argmax()],
        }

    hashed_df = points_df.withColumn("hash", F.xxhash64("point"))
    candidates_df = _reduce_per_start(
        hashed_df,
        len(run_centres),
        sample_candidate,
        "start long, speed double, point array<double>",
    )
    return candidates_df.groupBy("start").agg(F.max_by("point", "speed")).collect()


def _update_centres(
    points_df: DataFrame, run_centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Perform one Lloyd iteration and return each run's updated centres and cost.

    An empty cluster is reinitialized to the point farthest from its assigned centre.
    """

    def summarize_clusters(
        run: int, vectors: np.ndarray, batch: pa.RecordBatch
    ) -> Iterator[dict]:
        sq_distances = np.array(
            [((vectors - centre) ** 2).sum(axis=1) for centre in run_centres[run]]
        )
        labels = sq_distances.argmin(axis=0)
        counts = batch["count"].to_numpy()
        for label in np.unique(labels):
            in_cluster = labels == label
            cluster_sq_distances = sq_distances[label, in_cluster]
            yield {
                "start": run,
                "cluster": label,
                "size": counts[in_cluster].sum(),
                "mean": np.average(
                    vectors[in_cluster], axis=0, weights=counts[in_cluster]
                ),
                "cost": cluster_sq_distances @ counts[in_cluster],
                "square": cluster_sq_distances.max(),
                "point": vectors[in_cluster][cluster_sq_distances.argmax()],
            }

    schema = (
        "start long, cluster long, size long, mean array<double>, cost double,"
        " square double, point array<double>"
    )
    cluster_stats = (
        _reduce_per_start(points_df, len(run_centres), summarize_clusters, schema)
        .groupBy("start", "cluster")
        .agg(
            Summarizer.mean(array_to_vector(F.col("mean")), F.col("size")).alias(
                "mean"
            ),
            F.sum("cost").alias("cost"),
            F.max(F.struct("square", "point")).alias("farthest"),
        )
        .collect()
    )
    new_centres = np.empty_like(run_centres)
    costs = np.zeros(len(run_centres))
    for row in sorted(cluster_stats, key=lambda row: row.farthest):
        new_centres[row.start] = row.farthest.point
    for row in cluster_stats:
        new_centres[row.start, row.cluster] = row.mean.toArray()
        costs[row.start] += row.cost
    return new_centres, costs


def _reduce_per_start(
    points_df: DataFrame, num_runs: int, reduce_fn: Callable, schema: str
) -> DataFrame:
    """Apply ``reduce_fn`` to each Arrow batch once per run and return the resulting rows."""

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
            rows = [
                row for run in range(num_runs) for row in reduce_fn(run, vectors, batch)
            ]
            yield pa.RecordBatch.from_pylist(rows)

    return points_df.mapInArrow(reduce_batches, schema)
