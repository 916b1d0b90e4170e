"""Near-duplicate document detection using SimHash with pigeonring filtering.

A fingerprint's bits are split into a ring of m segments. If two fingerprints are within Hamming
distance d, there is a start segment from which every chain of l segments has at most l * d / m
differing bits. For the first few segments this threshold is below one bit, so they must match
exactly and can serve as a bucket key. Within a bucket, longer chains prune candidate pairs before
the full Hamming distance is computed.

See Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search" (2018).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.arrays import spanning_forest_edges
from tillhouse.llm.groups import with_component_ids
from tillhouse.llm.workers import as_bytes, map_texts, prepare_workers
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_alike
from tillhouse.sources.scratch import materialize

FINGERPRINT_BITS = 64
_HASH_SEED = 42

# A distance of 2 gives 2^24 bucket keys, so random collisions alone reach this limit only at about
# 60 billion distinct fingerprints.
BUCKET_LIMIT = 4096

# The smallest allowed bucket limit; a ring with this few possible values is never split.
_MIN_BUCKET_LIMIT = 2**8


@dataclass(frozen=True)
class SegmentRing:
    """A ring of segments over an integer's low ``bits``, for finding pairs within ``distance``."""

    bits: int
    distance: int
    segments: int = 8

    @property
    def equal_segments(self) -> int:
        """The number of leading segments in a chain that must match exactly."""
        return (self.segments - 1) // max(self.distance, 1)

    @property
    def key_bits(self) -> int:
        return self.equal_segments * self.bits // self.segments

    def turned(self, value: Column, start: int) -> Column:
        """Rotate ``value`` so that segment ``start`` occupies the lowest bits."""
        shift = self._edge(start)
        if not shift:
            return value
        wrapped = F.shiftleft(value.bitwiseAND(2**shift - 1), self.bits - shift)
        return F.shiftrightunsigned(value, shift).bitwiseOR(wrapped)

    def viable(self, xors: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of pairs whose chains are all within their distance thresholds.

        ``xors`` holds the XOR of each pair's rotated values, and ``starts`` its start segment.
        """
        candidates = np.arange(len(xors))
        all_starts = np.arange(self.segments, dtype=np.uint64)
        for length in range(self.equal_segments + 1, self.segments):
            chain_masks = (
                1 << self._edge(all_starts + length) - self._edge(all_starts)
            ) - 1
            distances = np.bitwise_count(
                xors[candidates] & chain_masks[starts[candidates]]
            )
            candidates = candidates[
                distances <= length * self.distance // self.segments
            ]
        return candidates

    def _edge(self, segment):
        return segment * self.bits // self.segments


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (its component's minimum id).

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    Text shorter than a shingle is treated as one shingle; null or blank text has fingerprint 0 and
    is matched like any other. Duplicate rows are preserved. Null ids are excluded from the minimum,
    so ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprint = map_texts(docs.sparkSession, fingerprint_fn, "bigint", text_column)
    rows = materialize(
        docs.select(F.col(id_column).alias("id"), fingerprint.alias("node"))
    )
    nodes = materialize(rows.groupBy("node").agg(F.min("id").alias("id")))
    edges = build_hamming_edges(nodes.select("node"), max_distance, bucket_limit)
    components = with_component_ids(nodes, edges).drop("id")
    return join_alike(rows, components, ["node"]).toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the full row with the lowest id in each group from ``find_near_duplicate_groups``.

    Null ids sort last. Ties on id are broken by the text hash, and any remaining ties are broken
    arbitrarily.
    """
    sort_key = F.struct(
        F.isnull(id_column).alias("is_null"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    )
    rows = docs.select(
        sort_key.alias("id"),
        F.col(text_column).alias("text"),
        F.struct("*").alias("row"),
    )
    groups = find_near_duplicate_groups(
        rows, shingle_words, max_distance, id_column="id"
    )
    canonical_ids = materialize(
        groups.filter("id = component_id").groupBy("id").count()
    )
    deduped = rows.join(canonical_ids.filter("count = 1"), "id", "left_semi")
    # Only rows with duplicate keys need a second shuffle to deduplicate them.
    if not (duplicate_ids := canonical_ids.filter("count > 1")).isEmpty():
        deduped = deduped.union(
            rows.join(duplicate_ids, "id", "left_semi").dropDuplicates(["id"])
        )
    return deduped.select("row.*")


def build_hamming_edges(
    nodes: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Build edges (``node``, ``other``) between distinct 64-bit values by Hamming distance.

    The edges give the same connected components as all pairs within ``max_distance`` would.

    Buckets larger than ``bucket_limit`` are split instead of searched. Their members differ only in
    the non-key bits, which form a smaller ring that is processed in the same way.
    """
    ring = SegmentRing(FINGERPRINT_BITS, max_distance)
    if not 0 <= max_distance < ring.segments or bucket_limit < _MIN_BUCKET_LIMIT:
        raise ValueError(
            f"the distance must be below {ring.segments}, "
            f"and the bucket limit at least {_MIN_BUCKET_LIMIT}"
        )
    prepare_workers(nodes.sparkSession)
    edges = []
    members = nodes.selectExpr("node", "node AS value", "0L AS bucket")
    while True:
        members = _assign_buckets(members, ring)
        sizes = materialize(
            members.groupBy("bucket", "start").count().filter("count > 1")
        )
        within_limit = F.col("count") <= bucket_limit
        buckets = (
            join_alike(
                members, sizes.filter(within_limit), ["bucket", "start"], "left_semi"
            )
            .groupBy("bucket", "start")
            .agg(F.collect_list(F.struct("node", "value")).alias("members"))
        )
        edges.append(
            buckets.mapInArrow(
                partial(_find_bucket_edges, ring=ring), "node bigint, other bigint"
            )
        )
        if sizes.filter(~within_limit).isEmpty():
            return union_all(edges)
        oversized = join_alike(
            members, sizes.filter(~within_limit), ["bucket", "start"], "left_semi"
        )
        remaining_bits = F.shiftrightunsigned("value", ring.key_bits)
        members = materialize(oversized.withColumn("value", remaining_bits))
        ring = replace(ring, bits=ring.bits - ring.key_bits)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text.lower().split(), shingle_words)
        for text in as_bytes(texts)
    )
    return pa.array(np.frombuffer(packed, np.int64))


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> bytes:
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _assign_buckets(members: DataFrame, ring: SegmentRing) -> DataFrame:
    """Explode each member into one row per start segment, with its rotated value and bucket."""
    rotations = F.array(
        *(ring.turned(F.col("value"), start) for start in range(ring.segments))
    )
    bucket_key = F.col("value").bitwiseAND(2**ring.key_bits - 1)
    rotated = members.select(
        "node", "bucket", F.posexplode(rotations).alias("start", "value")
    )
    return rotated.withColumn("bucket", F.xxhash64("bucket", "start", bucket_key))


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], ring: SegmentRing
) -> Iterator[pa.RecordBatch]:
    """Compare bucket members at increasing offsets and yield a spanning forest of the matches."""
    for batch in batches:
        sizes, members = (
            batch["members"].value_lengths().to_numpy(),
            batch["members"].flatten(),
        )
        nodes, values = (members.field(name).to_numpy() for name in ("node", "value"))
        starts = np.repeat(batch["start"].to_numpy(), sizes)
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        left_indices = np.arange(len(nodes))
        edges = np.empty((2, 0), np.int64)
        for offset in range(1, sizes.max(initial=0)):
            left_indices = left_indices[
                left_indices + offset < bucket_ends[left_indices]
            ]
            xors = (values[left_indices] ^ values[left_indices + offset]).view(
                np.uint64
            )
            candidates = left_indices[ring.viable(xors, starts[left_indices])]
            pairs = nodes[np.stack([candidates, candidates + offset])]
            is_match = (
                np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= ring.distance
            )
            edges = np.hstack([edges, pairs[:, is_match]])
            if edges.shape[1] > 2 * len(nodes):
                edges = np.stack(spanning_forest_edges(*edges))
        yield pa.record_batch(list(spanning_forest_edges(*edges)), ["node", "other"])
