"""Test nearest-neighbour search and near-duplicate grouping against brute-force results."""

import math

import duckdb
import numpy as np
import pytest

from tests.llm.support import embeddings
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    collect_sorted_rows,
    settings,
)
from tillhouse.definitions import build_sql_definition
from tillhouse.llm import embedding_dedup, multi_index
from tillhouse.llm.binary_codes import Quantizer
from tillhouse.llm.vectors import normalize_rows


def make_invalid_vectors(dimension: int) -> list:
    padding = [1.0] * (dimension - 1)
    return [
        None,
        [],
        [0.0] * dimension,
        [None, *padding],
        [math.nan, *padding],
        [-math.inf, *padding],
    ]


def test_cells_by_distance_yields_each_cell_once_in_order():
    first_dists, second_dists = (
        np.random.default_rng(0).integers(0, 5, (2, 7)).astype(float)
    )
    cells = list(multi_index.cells_by_distance(first_dists, second_dists))
    assert sorted(cells) == list(range(49))
    assert np.all(np.diff(np.add.outer(first_dists, second_dists).ravel()[cells]) >= 0)


@pytest.mark.parametrize(("spread", "most_candidates"), [(0.1, 300), (100, 2400)])
def test_recall_is_high_on_clustered_and_uniform_vectors(
    spark, caplog, spread, most_candidates
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 24))[rng.integers(0, 60, 3000)]
    vectors = (centroids + spread * rng.normal(size=(3000, 24))).astype(np.float32)
    df = embeddings(spark, vectors)
    queries_df = df.filter("vec_id % 10 = 0")
    config = multi_index.Settings(
        query_sample=100, least_candidates=20, shard_rows=700, block_rows=90
    )
    with settings(spark, FORCE_SHUFFLE_CONF), caplog.at_level(
        "INFO", multi_index.log.name
    ):
        actual = collect_sorted_rows(
            multi_index.find_nearest_neighbours(df, queries_df, 5, config)
        )
    assert caplog.records[-1].args[1] < most_candidates

    unit_vectors = normalize_rows(vectors.astype(float))
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(3000)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 10)
        for vec_id in np.argsort(-cosines[query_id])[:5]
    }
    assert [row[:2] for row in actual] == [
        (q, n + 1) for q in range(0, 3000, 10) for n in range(5)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3]))
    assert all(
        abs(score - cosines[query_id, vec_id]) < 1e-14
        for query_id, _, vec_id, score in actual
    )
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.95 * len(expected)


def test_breaks_ties_by_lowest_id_and_ignores_invalid_vectors(spark):
    vectors = [
        *[[1, 2, 3]] * 400,
        [-1, -2, -3],
        [1, 2],
        *make_invalid_vectors(3),
        [1, 2, 3],
        [1, 2, 3],
    ]
    df = embeddings(spark, vectors, ids=[*range(408), None, 1])
    queries_df = df.filter("vec_id IN (1, 399) OR vec_id >= 400 OR vec_id IS NULL")
    actual = collect_sorted_rows(multi_index.find_nearest_neighbours(df, queries_df, 2))
    assert actual == [
        *((1, 1, 0, 1.0), (1, 2, 2, 1.0), (399, 1, 0, 1.0), (399, 2, 1, 1.0)),
        *((400, 1, 0, -1.0), (400, 2, 1, -1.0)),
    ]


def test_returns_all_neighbours_when_fewer_than_k_exist(spark):
    df = embeddings(spark, [[2], [-3]])
    assert collect_sorted_rows(multi_index.find_nearest_neighbours(df, df)) == [
        (0, 1, 1, -1.0),
        (1, 1, 0, -1.0),
    ]


@pytest.mark.parametrize("cosine", [0.0, 0.9])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(cosine):
    pair = np.zeros((2, 40))
    pair[0, 0], pair[1, :2] = 1, (cosine, math.sqrt(1 - cosine**2))
    errors, deviations = [], []
    for seed in range(600):
        quantizer = Quantizer(40, np.random.default_rng(seed))
        codes = quantizer.unpack(quantizer.pack(pair))
        errors.append(codes.estimates(np.array([0]), np.array([1]))[0] - cosine)
        deviations.append(codes.deviations(0, codes.steps[1], cosine))
    assert abs(np.mean(errors)) < 3 * np.std(errors) / math.sqrt(600)
    assert 0.7 < np.std(np.divide(errors, deviations)) < 1.1


@pytest.mark.parametrize("bands_at_once", [5, 100])
def test_links_and_groups_match_brute_force_with_tiled_buckets(spark, bands_at_once):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(300, 48))
    near_duplicates = base_vectors[:100] + 0.48 * rng.normal(size=(100, 48))
    cluster = base_vectors[-1] + 0.3 * rng.normal(size=(150, 48))
    chain = [
        np.cos(angle) * base_vectors[-2] + np.sin(angle) * base_vectors[-3]
        for angle in np.arange(12) / 3
    ]
    vectors = [
        vector.tolist()
        for vector in (
            *base_vectors,
            *near_duplicates,
            *cluster,
            *chain,
            *[cluster[0]] * 40,
        )
    ]
    vectors += [*make_invalid_vectors(48), *make_invalid_vectors(48)]
    df = embeddings(spark, vectors, ids=rng.permutation(len(vectors)).tolist())

    config = embedding_dedup.Settings(
        bucket_rows=64, block_rows=60, bands_at_once=bands_at_once
    )
    actual_df = embedding_dedup.find_near_duplicate_vectors(df, 0.9, config)
    with duckdb.connect() as conn:
        conn.register("embeddings", df.select("vec_id", "embedding").toArrow())
        expected = conn.sql(
            build_sql_definition("group_near_embeddings")
        ).to_arrow_table()
    assert 60 < expected["n_links"].to_pylist().count(1) < 160
    assert_same_rows(actual_df, expected)


def test_links_duplicate_rows_and_never_keeps_null_ids(spark):
    vectors = [[1, 0], [1, 0], [2, 0.1], [0, 1], [1, 0, 0], None]
    df = embeddings(spark, vectors, ids=[4, 4, None, None, 1, 2])
    assert collect_sorted_rows(embedding_dedup.find_near_duplicate_vectors(df)) == [
        *((1, 0, 1, True), (2, 0, 2, True), (4, 2, 4, True), (4, 2, 4, True)),
        *((None, 0, None, False), (None, 2, 4, False)),
    ]
