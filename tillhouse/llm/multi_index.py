"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

The two halves of each unit vector are quantised independently, so k centroids per half give k * k
cells. A query uses a heap to probe cells in ascending order of the sum of its two centroid
distances, until it reaches its candidate budget. The candidates are then reranked by exact cosine
similarity. The budget is calibrated against a brute-force search on a sample of the queries.

Index entries are partitioned into evenly sized shards, regardless of cell skew. Queries are routed
in blocks to the shards they probe, so each task holds one shard and one query block.

See Babenko and Lempitsky, "The Inverted Multi-Index" (2012).
"""

from __future__ import annotations

import heapq
import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import sum_rows_by_group
from tillhouse.llm.vectors import (
    as_matrix,
    infer_dimension,
    cosine_similarities,
    normalize_rows,
    filter_valid_vectors,
)
from tillhouse.llm.workers import prepare_workers, slice_batches
from tillhouse.operators.joins import join_alike
from tillhouse.operators.ranking import first_per_group
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

_ROWS_PER_CELL = 16
_MAX_CENTROIDS = 1024
_LLOYD_ITERATIONS = 12
_EPSILON = 1e-9
_SCORE_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class Settings:
    """Search settings: the target ``recall``, sample size limits, and per-task row counts."""

    recall: float = 0.98
    centroid_sample: int = 20_000
    query_sample: int = 256
    least_candidates: int = 200
    shard_rows: int = 4096
    block_rows: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, count: int) -> Codebooks:
        """Run k-means on each half of the sampled vectors, which must be in random order."""
        return cls(
            *(
                _fit_centroids(half, count)
                for half in np.array_split(unit_vectors, 2, axis=1)
            )
        )

    def distances(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_half, second_half = np.array_split(unit_vectors, 2, axis=1)
        return _squared_distances(first_half, self.first), _squared_distances(
            second_half, self.second
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        first_dists, second_dists = self.distances(unit_vectors)
        return first_dists.argmin(axis=1) * len(self.second) + second_dists.argmin(
            axis=1
        )


@dataclass(frozen=True)
class _ShardLayout:
    """A contiguous layout of cells, split into shards. Holds at most about a million cells."""

    codebooks: Codebooks
    sizes: np.ndarray
    starts: np.ndarray
    shard_rows: int


def find_nearest_neighbours(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    count: int = 5,
    settings: Settings = Settings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the ``count`` nearest rows found per query: ``query_id``, ``rank``, id and ``score``.

    The score is the exact cosine similarity in double precision, with ties broken by lowest id. A
    query never matches a row with its own id, and returns all other rows if there are too few.
    Corpus rows and queries are dropped if their id is null, or their vector is null, zero,
    non-finite or not of the corpus's most common dimension. Rows are deduplicated, and queries with
    the same id share one result list. Other columns are ignored. If either input is empty, so is
    the result.
    """
    spark = corpus_df.sparkSession
    columns = [
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).alias("vector"),
    ]
    corpus_df, queries_df = (
        df.select(*columns).dropna(subset="id") for df in (corpus_df, queries_df)
    )
    dimension = infer_dimension(corpus_df)
    corpus_df = filter_valid_vectors(corpus_df, dimension).distinct()
    # Identical vectors tie, so only their lowest ids can rank. Keep one extra for a self-match.
    corpus_df = materialize(
        first_per_group(corpus_df, ["vector"], ["id"], count + 1).drop("place")
    )
    queries_df = materialize(filter_valid_vectors(queries_df, dimension).distinct())

    sample_queries = _sample_rows(queries_df, settings.query_sample, settings.seed)
    if corpus_df.isEmpty() or not len(sample_queries):
        candidates_df = spark.createDataFrame(_SCORE_SCHEMA.empty_table())
    else:
        prepare_workers(spark)
        index_df, layout = _build_index(corpus_df, settings)
        budget = _estimate_candidate_budget(
            index_df, layout, sample_queries, count, settings
        )
        candidates_df = _search_shards(
            index_df, layout, queries_df, budget, count, settings
        )
    top_k_df = first_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "id"], count
    )
    return top_k_df.selectExpr(
        "query_id", "place AS rank", f"id AS `{id_column}`", "score"
    )


def cells_by_distance(
    first_dists: np.ndarray, second_dists: np.ndarray
) -> Iterator[int]:
    """Yield all cells by ascending ``first_dists[i] + second_dists[j]``.

    The heap holds only the pairs on the search frontier.
    """
    rows = first_dists.argsort().tolist()
    columns = second_dists.argsort().tolist()
    row_dists = first_dists[rows].tolist()
    column_dists = second_dists[columns].tolist()
    frontier = [(row_dists[0] + column_dists[0], 0, 0)]
    while frontier:
        _, i, j = heapq.heappop(frontier)
        yield rows[i] * len(columns) + columns[j]
        if j + 1 < len(columns):
            heapq.heappush(frontier, (row_dists[i] + column_dists[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(frontier, (row_dists[i + 1] + column_dists[0], i + 1, 0))


def _build_index(
    corpus_df: DataFrame, settings: Settings
) -> tuple[DataFrame, _ShardLayout]:
    """Fit the codebooks, assign each row to a ``cell``, and compute the shard layout."""
    sample = normalize_rows(
        as_matrix(
            _sample_rows(corpus_df, settings.centroid_sample, settings.seed)["vector"]
        )
    )
    num_centroids = min(
        math.isqrt(corpus_df.count() // _ROWS_PER_CELL) + 1, _MAX_CENTROIDS, len(sample)
    )
    codebooks = Codebooks.fit(sample, num_centroids)

    @F.arrow_udf("bigint")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(normalize_rows(as_matrix(vectors))))

    index_df = materialize(corpus_df.withColumn("cell", assign_cell("vector")))
    cell_counts = index_df.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(num_centroids**2, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return index_df, _ShardLayout(
        codebooks, cell_sizes, np.cumsum(cell_sizes) - cell_sizes, settings.shard_rows
    )


def _estimate_candidate_budget(
    index_df: DataFrame,
    layout: _ShardLayout,
    queries: pa.Table,
    count: int,
    settings: Settings,
) -> int:
    """Estimate how many candidates each query must scan to reach the target recall."""
    query_vectors = as_matrix(queries["vector"])
    query_ids = queries["id"].to_numpy()

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, settings.shard_rows):
            entry_vectors = as_matrix(batch["vector"])
            entry_ids = batch["id"].to_numpy()
            approx_scores = (
                normalize_rows(query_vectors) @ normalize_rows(entry_vectors).T
            )
            query_idx, entry_idx, scores = _select_top_k(
                approx_scores, query_vectors, query_ids, entry_vectors, entry_ids, count
            )
            columns = [
                query_idx,
                entry_ids[entry_idx],
                scores,
                batch["cell"].take(entry_idx),
            ]
            yield pa.record_batch(columns, ["query", "id", "score", "cell"])

    neighbours_df = index_df.mapInArrow(
        search_brute_force, "query bigint, id bigint, score double, cell bigint"
    )
    ground_truth_cells = defaultdict(list)
    for row in first_per_group(
        neighbours_df, ["query"], [F.desc("score"), "id"], count
    ).collect():
        ground_truth_cells[row.query].append(row.cell)

    first_dists, second_dists = layout.codebooks.distances(
        normalize_rows(query_vectors)
    )
    scan_counts = [0]
    for query_idx, cells in ground_truth_cells.items():
        cell_dists = np.add.outer(
            first_dists[query_idx], second_dists[query_idx]
        ).ravel()
        scan_counts += (
            layout.sizes @ (cell_dists <= cell_dists[cell]) - layout.sizes[cell]
            for cell in cells
        )
    budget = int(np.quantile(scan_counts, settings.recall, method="higher")) + 1
    log.info(
        "a recall of %s takes %d of %d entries",
        settings.recall,
        budget,
        layout.sizes.sum(),
    )
    return max(budget, settings.least_candidates, count + 1)


def _search_shards(
    index_df: DataFrame,
    layout: _ShardLayout,
    queries_df: DataFrame,
    budget: int,
    count: int,
    settings: Settings,
) -> DataFrame:
    """Return each query's top ``count`` entries from every shard it probes."""
    layout_broadcast = index_df.sparkSession.sparkContext.broadcast(layout)

    @F.arrow_udf("bigint")
    def assign_shard(cells: pa.Array, salts: pa.Array) -> pa.Array:
        shard_layout = layout_broadcast.value
        cells = cells.to_numpy()
        offsets = (
            shard_layout.starts[cells] + salts.to_numpy() % shard_layout.sizes[cells]
        )
        return pa.array(offsets // shard_layout.shard_rows)

    schema = f"{queries_df.schema.toDDL()}, shard bigint, cells array<int>"
    # Queries are small but compute-heavy, so byte size is a poor guide to the partition count.
    queries_df = queries_df.repartition(
        queries_df.sparkSession.sparkContext.defaultParallelism
    )
    routed_df = materialize(
        queries_df.mapInArrow(
            partial(_route_queries_to_shards, shared=layout_broadcast, budget=budget),
            schema,
        )
    )
    block_counts_df = materialize(
        routed_df.groupBy("shard").agg(
            F.ceil(F.count("*") / settings.block_rows).alias("blocks")
        )
    )
    routed_df = join_alike(routed_df, block_counts_df, ["shard"])
    routed_df = routed_df.withColumn(
        "block", F.pmod(F.xxhash64("id", "vector"), "blocks")
    )
    index_df = index_df.withColumn(
        "shard", assign_shard("cell", F.xxhash64("id", "vector"))
    )
    index_df = join_alike(index_df, block_counts_df, ["shard"])
    index_df = index_df.withColumn("block", F.expr("explode(sequence(0L, blocks - 1))"))
    routed_df, index_df = (
        df.drop("blocks").groupBy("shard", "block") for df in (routed_df, index_df)
    )

    def rerank(queries: pa.Table, entries: pa.Table) -> pa.Table:
        if not (len(queries) and len(entries)):
            return _SCORE_SCHEMA.empty_table()
        return _rerank(queries, entries.sort_by("cell"), count)

    return routed_df.cogroup(index_df).applyInArrow(
        rerank, "query_id bigint, id bigint, score double"
    )


def _route_queries_to_shards(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, budget: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed shard, listing the cells to probe in that shard."""
    layout = shared.value
    cell_sizes = layout.sizes.tolist()
    first_shards = (layout.starts // layout.shard_rows).tolist()
    last_shards = ((layout.starts + layout.sizes - 1) // layout.shard_rows).tolist()
    for queries in slice_batches(batches, 256):
        distances = layout.codebooks.distances(
            normalize_rows(as_matrix(queries["vector"]))
        )
        for query_idx, (first_dists, second_dists) in enumerate(zip(*distances)):
            cells_by_shard = defaultdict(list)
            num_candidates = 0
            for cell in filter(
                cell_sizes.__getitem__, cells_by_distance(first_dists, second_dists)
            ):
                for shard in range(first_shards[cell], last_shards[cell] + 1):
                    cells_by_shard[shard].append(cell)
                num_candidates += cell_sizes[cell]
                if num_candidates >= budget:
                    break
            routed = queries.take([query_idx] * len(cells_by_shard)).append_column(
                "shard", list(cells_by_shard)
            )
            yield routed.append_column(
                "cells", pa.array(cells_by_shard.values(), pa.list_(pa.int32()))
            )


def _rerank(queries: pa.Table, entries: pa.Table, count: int) -> pa.Table:
    query_vectors = as_matrix(queries["vector"])
    entry_vectors = as_matrix(entries["vector"])
    unit_queries = normalize_rows(query_vectors)
    unit_entries = normalize_rows(entry_vectors)
    probed_cells = pc.list_flatten(queries["cells"]).to_numpy()
    order = probed_cells.argsort()
    cells, cell_offsets = np.unique(probed_cells[order], return_index=True)
    queries_by_cell = np.split(
        pc.list_parent_indices(queries["cells"]).to_numpy()[order], cell_offsets[1:]
    )
    starts, ends = np.searchsorted(entries["cell"].to_numpy(), [cells, cells + 1])

    approx_scores = np.full((len(query_vectors), len(entry_vectors)), -np.inf)
    for cell_queries, start, end in zip(queries_by_cell, starts, ends):
        approx_scores[cell_queries, start:end] = (
            unit_queries[cell_queries] @ unit_entries[start:end].T
        )
    query_ids = queries["id"].to_numpy()
    entry_ids = entries["id"].to_numpy()
    query_idx, entry_idx, scores = _select_top_k(
        approx_scores, query_vectors, query_ids, entry_vectors, entry_ids, count
    )
    return pa.table(
        [query_ids[query_idx], entry_ids[entry_idx], scores], schema=_SCORE_SCHEMA
    )


def _select_top_k(
    approx_scores: np.ndarray,
    query_vectors: np.ndarray,
    query_ids: np.ndarray,
    entry_vectors: np.ndarray,
    entry_ids: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select each query's top entries: shortlist by ``approx_scores``, then rank by exact cosine."""
    approx_scores[query_ids[:, None] == entry_ids] = -np.inf
    kth = max(len(entry_ids) - count, 0)
    threshold = np.maximum(np.partition(approx_scores, kth, axis=1)[:, kth, None], -1)
    query_idx, entry_idx = np.nonzero(approx_scores >= threshold - _EPSILON)
    scores = cosine_similarities(query_vectors, entry_vectors, query_idx, entry_idx)
    order = np.lexsort((entry_ids[entry_idx], -scores, query_idx))
    top_k = order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < count
    ]
    return query_idx[top_k], entry_idx[top_k], scores[top_k]


def _sample_rows(df: DataFrame, size: int, seed: int) -> pa.Table:
    return df.orderBy(F.xxhash64(F.lit(seed), "id", "vector")).limit(size).toArrow()


def _fit_centroids(points: np.ndarray, count: int) -> np.ndarray:
    centroids = points[:count].copy()
    for _ in range(_LLOYD_ITERATIONS if points.size else 0):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        cluster_sizes = np.bincount(labels, minlength=count)[:, None]
        np.divide(
            sum_rows_by_group(labels, points, count),
            cluster_sizes,
            out=centroids,
            where=cluster_sizes > 0,
        )
    return centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T
