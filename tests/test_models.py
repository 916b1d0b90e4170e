"""Validate models against brute-force implementations, defining equations, or holdout data."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_dataframe,
    order,
    collect_sorted_rows,
    run_sql,
    make_till_row,
    write_data_folder,
)
from tillhouse.audits.names import cluster_branch_spellings
from tillhouse.functions.times import is_in_period
from tillhouse.models import imputation, queries
from tillhouse.models.assortment import compute_quantity_limits
from tillhouse.models.day_effects import estimate_expected_orders
from tillhouse.models.forecast import forecast_orders
from tillhouse.models.inspection import draw_audit_sample, rank_by_anomaly_score
from tillhouse.operators.frames import literal_rows
from tillhouse.operators.kmeans import cluster
from tillhouse.periods import CLOSING_DATE, TRADING_PERIOD
from tillhouse.plans.facts import valid_sales
from tillhouse.schema import CUSTOMER, ORDER, PRODUCT, TILL_ROWS
from tillhouse.sources.folders import DataFolder

IN_PERIOD = "dt::DATE BETWEEN '2019-01-01' AND '2019-03-30'"
IN_TRAINING_PERIOD = "dt::DATE BETWEEN '2019-01-01' AND '2019-03-16'"
IN_HOLDOUT_PERIOD = "dt::DATE BETWEEN '2019-03-17' AND '2019-03-30'"
WITH_CUSTOMER = "FROM nds_order JOIN nds_customer USING (customer_id)"
WITH_PRODUCT = "FROM nds_order JOIN nds_product USING (product_id)"


def rmse(errors) -> float:
    return (
        float(np.sqrt(np.mean(np.square(np.asarray(errors, dtype=float)))))
        if len(errors)
        else 0
    )


@pytest.fixture(params=["large_data", "sample_data", "awkward_data", "empty_data"])
def data(request) -> tuple[str, str]:
    return request.param, request.getfixturevalue(request.param)


def test_forecast_beats_or_matches_baseline(spark, data):
    dataset, folder = data
    daily_counts_sql = f"SELECT branch_id, dayofyear(dt), count(*) FROM nds_order WHERE {IN_PERIOD} GROUP BY ALL"
    counts = defaultdict(lambda: np.zeros(89))
    for branch, day, count in collect_sorted_rows(run_sql(folder, daily_counts_sql)):
        counts[branch][day - 1] = count
    rows = collect_sorted_rows(queries.forecast_branch_orders(spark, folder))

    assert [row[:4] for row in rows] == [
        (
            branch,
            20190317 + offset,
            daily_counts[75 + offset],
            pytest.approx(daily_counts[47:75].mean()),
        )
        for branch, daily_counts in counts.items()
        if daily_counts[:75].any()
        for offset in range(14)
    ]
    assert all(0 <= row[4] < np.inf for row in rows)
    baseline_rmse, forecast_rmse = (
        rmse([row[column] - row[2] for row in rows]) for column in (3, 4)
    )
    assert forecast_rmse <= (0.9 if dataset == "large_data" else 1.15) * baseline_rmse


def test_holdout_orders_do_not_leak_into_forecast(spark, sample_data):
    orders_df = DataFolder(spark, sample_data).read(ORDER)
    training_period, holdout_period = TRADING_PERIOD.split_off(queries.HOLDOUT_DAYS)
    with_holdout_df, without_holdout_df = (
        forecast_orders(df, training_period, holdout_period).drop("actual")
        for df in (orders_df, orders_df.where(is_in_period(training_period)))
    )
    assert_same_rows(with_holdout_df, without_holdout_df.toArrow())


def test_predicted_ratings_beat_or_match_mean_baseline(spark, data):
    dataset, folder = data
    rated_clause = f"{WITH_CUSTOMER} WHERE rating BETWEEN 1 AND 10"
    [(mean,)] = collect_sorted_rows(
        run_sql(folder, f"SELECT avg(rating) {rated_clause} AND {IN_TRAINING_PERIOD}")
    )
    result = queries.predict_rating(spark, folder).toArrow()

    assert_same_rows(
        result,
        run_sql(
            folder, f"SELECT order_id, rating {rated_clause} AND {IN_HOLDOUT_PERIOD}"
        ),
    )
    pairs = [
        (float(rating), prediction)
        for _, rating, prediction in collect_sorted_rows(result)
    ]
    assert all(1 <= prediction <= 10 for _, prediction in pairs)
    max_rmse_ratio = 0.92 if dataset in ("large_data", "sample_data") else 1.05
    assert rmse([a - b for a, b in pairs]) <= max_rmse_ratio * rmse(
        [a - mean for a, _ in pairs]
    )


def test_predicted_customer_types_beat_or_match_majority_class_baseline(spark, data):
    dataset, folder = data
    training_sql = f"SELECT customertype_id {WITH_CUSTOMER} WHERE {IN_TRAINING_PERIOD}"
    label_counts = Counter(
        label for (label,) in collect_sorted_rows(run_sql(folder, training_sql))
    )
    result = queries.predict_customer_type(spark, folder).toArrow()

    holdout_sql = (
        f"SELECT order_id, customertype_id {WITH_CUSTOMER} WHERE {IN_HOLDOUT_PERIOD}"
    )
    assert_same_rows(result, run_sql(folder, holdout_sql))
    rows = collect_sorted_rows(result)
    assert all(prediction in label_counts for _, _, prediction in rows)
    gain = sum(
        (prediction == label) - (max(label_counts, key=label_counts.get) == label)
        for _, label, prediction in rows
    )
    assert gain >= (0.2 if dataset in ("large_data", "sample_data") else -0.03) * len(
        rows
    )


@pytest.mark.parametrize(
    ("training_orders", "rating", "label"), [(0, 5.5, None), (1, 8.0, 3)]
)
def test_predictions_with_zero_or_one_training_row(
    spark, tmp_path, training_orders, rating, label
):
    holdout_order = order(
        9, branch_id=7, product_id=7, paymenttype_id=7, dt=datetime(2019, 3, 20)
    )
    tables = {
        ORDER: [holdout_order, *map(order, range(training_orders))],
        CUSTOMER: [(0, 0, 3, Decimal(8))],
    }
    folder = write_data_folder(tmp_path, tables)
    assert collect_sorted_rows(queries.predict_rating(spark, folder), "predicted") == [
        (pytest.approx(rating),)
    ]
    assert collect_sorted_rows(
        queries.predict_customer_type(spark, folder), "predicted_id"
    ) == [(label,)]


def test_predictions_do_not_require_target_leaking_columns(awkward_store):
    training_df = imputation.with_product_line(
        imputation.build_order_features(awkward_store), awkward_store
    )
    unrated_df = training_df.drop("customer_id", "rating").withColumn(
        "paymenttype_id", F.lit(404)
    )
    anonymous_df = unrated_df.drop("gender_id", "customertype_id")
    for predictions_df in (
        imputation.predict_ratings(training_df, unrated_df).where(
            "predicted IS NOT NULL"
        ),
        imputation.predict_customer_types(training_df, anonymous_df).where(
            "predicted_id IS NOT NULL"
        ),
    ):
        assert predictions_df.count() == training_df.count()


def assert_margins_match(rows) -> None:
    for axis in (0, 1):
        observed, expected = Counter(), Counter()
        for row in rows:
            observed[row[axis]] += row[2]
            expected[row[axis]] += row[3]
        assert dict(expected) == pytest.approx(dict(observed), rel=1e-9)


def test_day_effects_match_iterative_proportional_fitting(spark, any_data):
    daily_counts_sql = f"""SELECT branch_id, strftime(dt, '%Y%m%d')::INTEGER, count(*)
                FROM nds_order WHERE {IN_PERIOD} GROUP BY ALL"""
    rows = collect_sorted_rows(queries.fit_branch_day_effects(spark, any_data))
    assert [row[:3] for row in rows] == collect_sorted_rows(
        run_sql(any_data, daily_counts_sql)
    )
    assert_margins_match(rows)

    counts = np.array([row[2] for row in rows])
    fitted = np.ones(len(rows))
    groups_by_axis = [
        np.unique([row[axis] for row in rows], return_inverse=True)[1]
        for axis in (0, 1)
    ]
    for groups in groups_by_axis * 500:
        fitted *= (np.bincount(groups, counts) / np.bincount(groups, fitted))[groups]
    assert [row[3] for row in rows] == pytest.approx(fitted, rel=1e-9)
    assert [row[4] for row in rows] == pytest.approx(counts / fitted, rel=1e-9)


def test_day_effects_with_minimal_branch_overlap(spark):
    """An acyclic branch-day graph fits exactly, but the factors span 70 orders of magnitude."""
    cells = [
        (n, n + offset, 8 if offset else 1) for n in range(80) for offset in (0, 1)
    ]
    cells += [(100, 85, 3), (101, 87, 2), (101, 88, 500)]
    orders = [
        order(0, branch_id=branch, dt=datetime(2019, 1, 1) + timedelta(days=day))
        for branch, day, count in cells
        for _ in range(count)
    ]
    rows = collect_sorted_rows(
        estimate_expected_orders(make_dataframe(spark, ORDER, orders), TRADING_PERIOD)
    )
    assert [row[4] for row in rows] == pytest.approx([1] * len(cells), rel=1e-9)


def squared_error(points: np.ndarray, labels: np.ndarray) -> float:
    groups = (points[labels == label] for label in set(labels))
    return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)


def assert_kmeans_converged(points: np.ndarray, labels: np.ndarray, distances) -> None:
    num_clusters = min(4, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(num_clusters))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), labels], abs=1e-9
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=1e-9)


def test_branches_are_assigned_to_nearest_centroid(spark, any_data):
    rows = collect_sorted_rows(queries.segment_branches(spark, any_data))
    orders_pdf = run_sql(
        any_data, f"SELECT branch_id, productline_id {WITH_PRODUCT}"
    ).to_pandas()
    assert [row[:2] for row in rows] == sorted(Counter(orders_pdf.branch_id).items())
    if rows:
        counts = orders_pdf.value_counts().unstack(fill_value=0).sort_index().to_numpy()
        _, _, labels, distances = zip(*rows)
        assert_kmeans_converged(
            counts / counts.sum(axis=1, keepdims=True), np.array(labels), distances
        )


@pytest.mark.parametrize(("distinct_points", "copies"), [(2, 3), (8, 1), (60, 1)])
def test_kmeans_converges_to_near_optimal_clustering(spark, distinct_points, copies):
    points = (
        np.random.default_rng(0).random((distinct_points, 3)).repeat(copies, axis=0)
    )
    schema = {"n": "int", "point": "array<double>"}
    points_df = literal_rows(spark, schema, list(enumerate(points.tolist())))
    result_df = cluster(points_df, "point", 4)
    _, labels, distances = zip(
        *collect_sorted_rows(result_df, "n", "cluster", "distance")
    )

    assert_kmeans_converged(points, np.array(labels), distances)
    if len(points) <= 8:
        assignments = (
            np.array((0, *rest)) for rest in product(range(4), repeat=len(points) - 1)
        )
        min_error = min(squared_error(points, assignment) for assignment in assignments)
        assert squared_error(points, np.array(labels)) <= 1.2 * min_error + 1e-12


def test_kmeans_assigns_outliers_to_separate_clusters(spark):
    noise_expr = ", ".join(
        f"pmod(xxhash64(id, {axis}), 1000) / 2e5" for axis in range(3)
    )
    point_expr = (
        f"transform(array({noise_expr}), (x, axis) -> x + IF(axis = id, 1, 0)) AS point"
    )
    points_df = spark.range(20_003).selectExpr("id", point_expr)
    rows = collect_sorted_rows(cluster(points_df, "point", 4), "id", "cluster")
    labels = [label for _, label in rows]
    assert len(set(labels[:4])) == 4 and len(set(labels[3:])) == 1


def test_quantity_limits_match_brute_force_sigma_clipping(spark, any_data):
    quantities_sql = f"SELECT productline_id, list(quantity) {WITH_PRODUCT} WHERE quantity > 0 GROUP BY 1"
    expected = []
    for product_line, quantities in collect_sorted_rows(
        run_sql(any_data, quantities_sql)
    ):
        iterations = [quantities]
        while len(iterations) == 1 or iterations[-1] != iterations[-2]:
            mean = Fraction(sum(iterations[-1]), len(iterations[-1]))
            variance = sum((q - mean) ** 2 for q in iterations[-1]) / len(
                iterations[-1]
            )
            iterations.append(
                [q for q in iterations[-1] if (q - mean) ** 2 <= 9 * variance]
            )
        inliers = iterations[-1]
        outlier_count = len(quantities) - len(inliers)
        expected.append(
            (
                product_line,
                len(iterations) - 2,
                len(inliers),
                outlier_count,
                max(inliers),
                float(mean),
            )
        )
    assert (
        collect_sorted_rows(queries.derive_quantity_limits(spark, any_data)) == expected
    )


def test_quantity_at_exactly_three_sigma_is_not_clipped(spark):
    quantities = {0: [1] * 9 + [8], 1: [1] * 10 + [8], 2: [5, 5]}
    orders = [
        order(0, product_id=n, quantity=q)
        for n, values in quantities.items()
        for q in values
    ]
    products_df = make_dataframe(
        spark, PRODUCT, [(n, n, Decimal(1)) for n in quantities]
    )
    limits_df = compute_quantity_limits(
        make_dataframe(spark, ORDER, orders), products_df
    )
    assert collect_sorted_rows(limits_df) == [
        (0, 0, 10, 0, 8, 1.7),
        (1, 1, 10, 1, 1, 1.0),
        (2, 0, 2, 0, 5, 5.0),
    ]


def test_audit_sample_has_expected_size_and_weights(spark, any_data):
    orders = collect_sorted_rows(
        run_sql(any_data, "SELECT order_id, branch_id, invoice, dt FROM nds_order")
    )
    branch_counts = Counter(branch for _, branch, _, _ in orders)
    sample = collect_sorted_rows(queries.sample_orders_for_audit(spark, any_data))

    assert len({row[:4] for row in sample} & set(orders)) == len(sample)
    assert Counter(row[1] for row in sample) == {
        branch: min(50, n) for branch, n in branch_counts.items()
    }
    assert all(
        row[4] == branch_counts[row[1]] / min(50, branch_counts[row[1]])
        for row in sample
    )


def test_audit_sample_is_unbiased_and_deterministic_per_seed(spark, sample_data):
    orders_df = DataFolder(spark, sample_data).read(ORDER)
    sampled_ids = collect_sorted_rows(draw_audit_sample(orders_df), "order_id")
    assert (
        collect_sorted_rows(draw_audit_sample(orders_df.repartition(7)), "order_id")
        == sampled_ids
    )
    assert (
        collect_sorted_rows(draw_audit_sample(orders_df, seed=1), "order_id")
        != sampled_ids
    )

    for order_by in ("order_id", "dt, order_id"):
        rank_sql = f"""SELECT order_id,
                      (row_number() OVER (PARTITION BY branch_id ORDER BY {order_by}) - 0.5)
                      / count(*) OVER (PARTITION BY branch_id) FROM nds_order"""
        percentile_ranks = dict(collect_sorted_rows(run_sql(sample_data, rank_sql)))
        assert np.mean([percentile_ranks[n] for (n,) in sampled_ids]) == pytest.approx(
            0.5, abs=0.02
        )


def test_all_valid_sales_are_ranked_by_anomaly_score(spark, any_data):
    ranking = queries.score_suspicious_orders(spark, any_data).toArrow()
    assert_same_rows(
        ranking,
        run_reference_query(any_data, "valid_sales").select(["order_id", "total"]),
    )
    ranked_rows = collect_sorted_rows(ranking, "place", "score")
    assert [rank for rank, _ in ranked_rows] == list(range(1, len(ranked_rows) + 1))
    assert all(a >= b >= 0 for (_, a), (_, b) in zip(ranked_rows, ranked_rows[1:]))


def test_injected_anomalies_rank_highest(spark, awkward_store):
    anomalies = {
        "tax_rate": {"tax": Decimal(19)},
        "quantity": {"quantity": 200, "tax": Decimal(100)},
        "hour": {"dt": datetime(2019, 1, 5, 3)},
        "payment": {"paymenttype_id": 1},
    }
    order_overrides = [{}] * 100 + list(anomalies.values())
    orders = [order(n, **overrides) for n, overrides in enumerate(order_overrides)]
    awkward_store.replace(ORDER, make_dataframe(spark, ORDER, orders))
    ranking_df = rank_by_anomaly_score(valid_sales(awkward_store, CLOSING_DATE))
    signals = [
        signal for _, signal in collect_sorted_rows(ranking_df, "place", "main_signal")
    ]
    assert signals == [*anomalies, *[None] * 100]


def within_one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    prefix_len = next((n for n in range(len(a)) if a[n] != b[n]), len(a))
    return b[prefix_len + 1 :] in (a[prefix_len:], a[prefix_len + 1 :])


def brute_force_spelling_groups(counts: dict[str, int]) -> list[tuple]:
    groups = []
    for name in counts:
        normalized = name.strip(" ").lower()
        matching_groups = [
            g
            for g in groups
            if any(within_one_edit(normalized, m.strip(" ").lower()) for m in g)
        ]
        groups = [g for g in groups if g not in matching_groups] + [
            {name}.union(*matching_groups)
        ]
    return sorted(
        (
            name,
            counts[name],
            min(group, key=lambda member: (-counts[member], member)),
            len(group),
        )
        for group in groups
        for name in group
    )


def test_spelling_groups_match_pairwise_comparison(spark, any_data):
    spellings_sql = "SELECT branch, count(*) FROM till_rows WHERE branch IS NOT NULL GROUP BY branch"
    expected = brute_force_spelling_groups(
        dict(collect_sorted_rows(run_sql(any_data, spellings_sql)))
    )
    assert (
        collect_sorted_rows(
            cluster_branch_spellings(DataFolder(spark, any_data).read(TILL_ROWS))
        )
        == expected
    )


def test_spelling_groups_are_transitive_and_exclude_transpositions(spark):
    rng = random.Random(3)
    # Synthetic names: similar random strings, a long chain of single edits, and long strings that differ at the end.
    names = ["".join(rng.choices("aAb1:🛒 ", k=rng.randint(4, 7))) for _ in range(300)]
    names += ["z" * length for length in range(9, 40)]
    names += [
        "quay",
        "qauy",
        "ΟΔΟΣ",
        "οδος",
        "İİ",
        "y" * 3000 + "a",
        "y" * 3000 + "b",
        "y" * 2998,
    ]
    df = make_dataframe(
        spark, TILL_ROWS, [make_till_row(branch=name) for name in names]
    )
    assert collect_sorted_rows(
        cluster_branch_spellings(df)
    ) == brute_force_spelling_groups(Counter(names))
