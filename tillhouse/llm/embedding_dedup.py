"""Near-duplicate embedding detection using binary quantization and exact cosine verification.

Identical vectors are first deduplicated into one node. Nodes are bucketed by random-hyperplane LSH,
and large buckets are split into tiles. This stage shuffles binary codes instead of full vectors. A
pair is pruned if the upper confidence bound of its estimated similarity is below the threshold. The
remaining candidates are joined to their vectors and verified by exact cosine similarity. Each tile
returns link counts and a spanning forest instead of every matching pair.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arrays import number_array
from tillhouse.llm.arrays import spanning_forest_edges
from tillhouse.llm.binary_codes import Quantizer
from tillhouse.llm.groups import with_component_ids
from tillhouse.llm.vectors import (
    as_matrix,
    infer_dimension,
    cosine_similarities,
    normalize_rows,
    filter_valid_vectors,
)
from tillhouse.llm.workers import prepare_workers
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_alike
from tillhouse.sources.scratch import materialize, releasing_shuffles

_NUM_HYPERPLANES = 256
_TILE_KEYS = ("band", "bucket", "low", "high")


@dataclass(frozen=True)
class Settings:
    """Recall and partitioning settings for the similarity search.

    ``miss`` is the probability that a pair exactly at the threshold shares no bucket; more similar
    pairs are missed far less often. The upper bound is ``confidence`` standard deviations above
    the estimate. Buckets hold about ``bucket_rows`` rows regardless of table size, and a tile holds
    two blocks of about ``block_rows`` rows. Larger tables need more bands, which are shuffled in
    batches of ``bands_at_once`` so that disk usage per row does not grow with the table.
    """

    miss: float = 1e-4
    confidence: float = 4.5
    bucket_rows: int = 512
    block_rows: int = 1024
    bands_at_once: int = 8
    seed: int = 0


class _LshMatcher:
    """Shared state that lets every task quantize, bucket and compare vectors consistently."""

    def __init__(
        self, dimension: int, count: int, threshold: float, settings: Settings
    ):
        rng = np.random.default_rng(settings.seed)
        self.threshold = threshold
        self.confidence = settings.confidence
        self.quantizer = Quantizer(dimension, rng)
        self.planes = rng.normal(size=(dimension, _NUM_HYPERPLANES))
        bits = max(count // settings.bucket_rows, 1).bit_length()
        bands = range(_required_band_count(bits, threshold, settings.miss))
        band_planes = np.array(
            [rng.permutation(_NUM_HYPERPLANES) < bits for _ in bands]
        )
        self.masks = np.packbits(band_planes, axis=1).view(np.int64)

    def describe(self, vectors: pa.Array) -> pa.Array:
        unit_vectors = normalize_rows(as_matrix(vectors))
        signatures = np.packbits(unit_vectors @ self.planes > 0, axis=1).view(np.int64)
        columns = [self.quantizer.pack(unit_vectors), pa.array(list(signatures))]
        return pa.StructArray.from_arrays(columns, ["code", "sides"])

    def shortlist(self, tile: pa.Table) -> pa.Table:
        """Return the tile's rows that are in a candidate pair and need exact verification."""
        return tile.take(np.union1d(*self._possible_pairs(tile)))

    def link(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs and return partial ``links`` counts with spanning forest edges."""
        left, right = self._possible_pairs(tile)
        matrix = as_matrix(tile["vector"])
        is_match = cosine_similarities(matrix, matrix, left, right) >= self.threshold
        left, right = left[is_match], right[is_match]
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        links = np.zeros_like(copies)
        parents = np.arange(len(nodes))
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        np.put(parents, *spanning_forest_edges(left, right))
        return pa.table(
            {"node": nodes, "other": nodes[parents], "links": links}
        ).filter(links > 0)

    def _possible_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pairs, excluding those in an earlier band or pruned by either code."""
        band, _, low, high = (tile[name][0].as_py() for name in _TILE_KEYS)
        codes = self.quantizer.unpack(tile["code"])
        blocks = tile["block"].to_numpy()

        def compute_cutoff(indices: np.ndarray, steps: np.ndarray) -> np.ndarray:
            return self.threshold - self.confidence * codes.deviations(
                indices, steps, self.threshold
            )

        rows = np.flatnonzero(blocks == low)
        columns = np.flatnonzero(blocks == high)
        estimates = codes.corrected[rows] @ codes.rounded[columns].T
        i, j = np.nonzero(estimates >= compute_cutoff(rows, codes.steps.max())[:, None])
        is_pair = (i < j) | (low < high)
        left = rows[i[is_pair]]
        right = columns[j[is_pair]]

        signatures = pc.list_flatten(tile["sides"]).to_numpy().reshape(len(tile), -1)
        for mask in self.masks[:band]:
            is_new = ((signatures[left] ^ signatures[right]) & mask).any(axis=1)
            left, right = left[is_new], right[is_new]
        for _ in range(2):
            is_candidate = codes.estimates(left, right) >= compute_cutoff(
                left, codes.steps[right]
            )
            left, right = right[is_candidate], left[is_candidate]
        return left, right


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.9,
    settings: Settings = Settings(),
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each row's id, near-duplicate count ``n_links``, ``component_id`` and ``kept`` flag.

    Rows are linked if their exact cosine similarity is at least ``threshold``; identical vectors
    are always linked. Each component is labelled with its minimum id, and that row is kept. Vectors
    that are null, zero, non-finite or not of the most common dimension have no links. Duplicate
    rows are preserved in the output and count as copies. A row with a null id is linked as usual
    but never kept. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    prepare_workers(df.sparkSession)
    df = df.select(F.col(id_column).alias("id"), F.col(vector).alias("vector"))
    dimension = infer_dimension(df)
    nodes = materialize(
        filter_valid_vectors(df, dimension)
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    matcher = _LshMatcher(dimension, nodes.count(), threshold, settings)
    with releasing_shuffles(df.sparkSession):
        edges = materialize(_find_similarity_edges(nodes, matcher, settings))

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    labelled_nodes = (
        with_component_ids(nodes, edges).join(link_counts, "node", "left").drop("id")
    )
    component_id = F.coalesce("component_id", "id")
    return join_alike(df, labelled_nodes, ["vector"], "left").select(
        F.col("id").alias(id_column),
        F.expr("coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )


def _find_similarity_edges(
    nodes: DataFrame, matcher: _LshMatcher, settings: Settings
) -> DataFrame:
    @F.arrow_udf("struct<code: binary, sides: array<bigint>>")
    def encode(vectors: pa.Array) -> pa.Array:
        return matcher.describe(vectors)

    encoded = materialize(
        nodes.select("node", encode("vector").alias("it")).select("node", "it.*")
    )

    def find_candidates(first_band: int) -> DataFrame:
        masks = matcher.masks[first_band : first_band + settings.bands_at_once]
        tiles = _assign_tiles(encoded, masks, settings.block_rows)
        grouped = tiles.withColumn("band", F.col("band") + first_band).groupBy(
            *_TILE_KEYS
        )
        return materialize(
            grouped.applyInArrow(lambda tile: matcher.shortlist(tile), tiles.schema)
        )

    candidates = union_all(
        map(find_candidates, range(0, len(matcher.masks), settings.bands_at_once))
    )
    by_tile = candidates.join(nodes.drop("id"), "node").groupBy(*_TILE_KEYS)
    return by_tile.applyInArrow(
        lambda tile: matcher.link(tile), "node long, other long, links long"
    )


def _assign_tiles(encoded: DataFrame, masks: np.ndarray, block_rows: int) -> DataFrame:
    """Assign each node to one bucket per band and replicate it to every tile with its block."""
    buckets = F.transform(
        F.array(*(number_array(mask, "bigint") for mask in masks)),
        lambda mask: F.xxhash64(
            F.zip_with("sides", mask, lambda a, b: a.bitwiseAND(b))
        ),
    )
    bucketed = encoded.select("*", F.posexplode(buckets).alias("band", "bucket"))
    num_blocks = F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")
    oversized = materialize(
        bucketed.groupBy("band", "bucket").agg(num_blocks).filter("blocks > 1")
    )
    return (
        join_alike(bucketed, oversized, ["band", "bucket"], "left")
        .fillna({"blocks": 1})
        .withColumn("block", F.expr("int(pmod(xxhash64(node), blocks))"))
        .withColumn("partner", F.expr("explode(sequence(0, blocks - 1))"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("blocks", "partner")
    )


def _required_band_count(bits: int, threshold: float, max_miss_rate: float) -> int:
    """Return the fewest bands that miss a pair at the threshold at a rate <= ``max_miss_rate``.

    Each band uses ``bits`` hyperplanes.
    """
    p_flip = math.acos(threshold) / math.pi
    counts = range(_NUM_HYPERPLANES + 1)
    pmf = [
        math.comb(_NUM_HYPERPLANES, n)
        * p_flip**n
        * (1 - p_flip) ** (_NUM_HYPERPLANES - n)
        for n in counts
    ]
    p_miss = np.array(
        [
            1
            - math.comb(_NUM_HYPERPLANES - n, bits) / math.comb(_NUM_HYPERPLANES, bits)
            for n in counts
        ]
    )
    num_bands = 1
    while pmf @ p_miss**num_bands > max_miss_rate:
        num_bands += 1
    return num_bands
