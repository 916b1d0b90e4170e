import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    generate_random_words,
)
from tests.support import FORCE_SHUFFLE_CONF, collect_sorted_rows, settings
from tillhouse.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicate_groups,
)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def brute_force_hamming_pairs(
    values: list[int], max_distance: int
) -> list[tuple[int, int]]:
    fingerprints = np.array(values, np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ).tolist()


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "ONE", "Two words", "long text " * 100_000]
    for _ in range(6):
        words = generate_random_words(rng, 400)
        for _ in range(25):
            words[rng.randrange(400)] = rng.choice(words).upper()
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = list(map(plain_fingerprint, texts))
    components = reference_connected_components(
        range(len(texts)), brute_force_hamming_pairs(fingerprints, 2)
    )
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in components.items()
    )

    actual = collect_sorted_rows(find_near_duplicate_groups(documents(spark, texts)))
    assert [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ] == [
        (doc_id, fingerprints[doc_id], components[doc_id])
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize("distance", [2, 3])
def test_splitting_skewed_buckets_preserves_connected_components(spark, distance):
    rng = random.Random(distance)
    centre = rng.getrandbits(64) | 2**63
    clustered = (
        centre ^ sum(2**bit for bit in rng.sample(range(10, 40), 5))
        for _ in range(1500)
    )
    uniform = [rng.getrandbits(64) for _ in range(300)]
    near_duplicates = (
        value ^ sum(2**bit for bit in rng.sample(range(64), distance))
        for value in uniform
    )
    values = list({*clustered, *uniform, *near_duplicates})
    nodes = np.array(values, np.uint64).view(np.int64).tolist()

    nodes_df = spark.createDataFrame(pa.table({"node": nodes}))
    with settings(spark, FORCE_SHUFFLE_CONF):
        edges = collect_sorted_rows(
            build_hamming_edges(nodes_df, distance, bucket_limit=256)
        )
    expected = [
        (nodes[i], nodes[j]) for i, j in brute_force_hamming_pairs(values, distance)
    ]
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, expected)


@pytest.mark.parametrize(("bits", "distance"), [(64, 2), (25, 2), (36, 3), (16, 5)])
def test_segment_ring_keeps_all_near_pairs_and_prunes_most_far_pairs(bits, distance):
    ring = SegmentRing(bits, distance)

    def find_candidates(xor_masks: list[int]) -> set[int]:
        candidates = set()
        for start in range(ring.segments):
            shift = start * bits // ring.segments
            rotated = [
                (mask >> shift | mask << bits - shift) % 2**bits for mask in xor_masks
            ]
            viable = ring.viable(
                np.array(rotated, np.uint64), np.full(len(rotated), start)
            )
            candidates |= {i for i in viable if rotated[i] % 2**ring.key_bits == 0}
        return candidates

    near = [
        sum(2**bit for bit in positions)
        for positions in combinations(range(bits), distance)
    ]
    far = [
        random.Random(n).getrandbits(bits - ring.key_bits) << ring.key_bits
        for n in range(500)
    ]
    assert len(find_candidates(near)) == len(near) and len(find_candidates(far)) < 200


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "A b"),
        (None, "c"),
        (None, "c"),
        (5, "d"),
        (9, "D"),
    ]
    rows += [(3, None), (2, " ")]
    ids, texts = zip(*rows)
    docs_df = documents(spark, texts, ids=ids)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (2, " "),
        (5, "a b"),
        (5, "d"),
        (None, "c"),
    ]
