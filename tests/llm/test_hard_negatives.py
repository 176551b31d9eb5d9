import math
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from tagloom.llm import angular, hard_negatives, queries
from tagloom.llm.hard_negatives import MiningConfig
from tests.helpers import read_table_rows, collect_sorted_tuples
from tests.llm.documents import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_triplets(rows, anchor_modulus):
    valid_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    points = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in valid_rows
    ]
    triplets = []
    for anchor_id, anchor_vector, anchor_label in (
        point for point in points if point[0] % anchor_modulus == 0
    ):
        scored = [
            (sum(x * y for x, y in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in points
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ][:5]:
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label
                and 30 * positive_score <= 100 * row[0] <= 90 * positive_score
            ][:10]
            triplets += [
                (anchor_id, positive_id, rank, row[1], positive_score, row[0])
                for rank, row in enumerate(negatives, 1)
            ]
    return sorted(triplets)


def mine_triplets(spark, rows, anchor_modulus, config=MiningConfig()):
    embeddings = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    return collect_sorted_tuples(
        hard_negatives.mine_hard_negatives(
            embeddings, col("vec_id") % anchor_modulus == 0, config
        )
    )


def make_points(vectors, directions, labels=None):
    return angular.Points(
        np.arange(len(vectors)),
        labels,
        vectors,
        *angular.compute_angles_and_norms(vectors, directions),
    )


@given(
    arrays(
        np.int64, (9, 3), elements=st.integers(-(10**9), 10**9) | st.integers(-2, 2)
    ),
    st.integers(1, 4),
)
def test_score_bounds_hold_for_single_vectors_and_blocks(vectors, block_size):
    # Use the vectors as their own reference directions to cover angles near 0 and pi, where rounding error is largest.
    vectors = np.vstack([vectors, -vectors[:2], [1, 0, 0]])
    points = make_points(
        vectors,
        angular.fit_reference_directions(
            vectors[vectors.any(axis=1)].astype(float), 12
        ),
    )
    lower, upper = (
        np.repeat(bound, block_size, axis=1)
        for bound in angular.compute_score_bounds(
            points.extent(), points.extent(block_size)
        )
    )
    assert (lower <= vectors @ vectors.T).all() and (vectors @ vectors.T <= upper).all()


@pytest.mark.parametrize("same_label", [True, False])
def test_top_k_is_exact_and_prunes_most_pairs_of_clustered_vectors(same_label):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(16, 32))[rng.integers(16, size=20_000)]
    vectors = np.floor(
        64 * (centroids + 0.3 * rng.normal(size=centroids.shape))
    ).astype(np.int64)
    points = make_points(
        vectors,
        angular.fit_reference_directions(vectors[:500].astype(float), 16),
        np.arange(20_000) % 3,
    )
    anchors = points.take(slice(100))
    scores = vectors[:100] @ vectors.T
    upper_bounds = scores.max(axis=1, keepdims=True) * 9 // 10
    with mock.patch.object(
        angular, "integer_scores", side_effect=angular.integer_scores
    ) as score_spy:
        top_k = angular.top_k_in_windows(
            anchors, upper_bounds // 3, upper_bounds, points, 10, same_label
        )

    for anchor_id, (anchor_scores, upper) in enumerate(zip(scores, upper_bounds)):
        is_candidate = ((points.labels == anchor_id % 3) == same_label) & (
            points.ids != anchor_id
        )
        in_window = np.flatnonzero(
            is_candidate & (upper // 3 <= anchor_scores) & (anchor_scores <= upper)
        )
        assert (
            top_k[3, top_k[0] == anchor_id].tolist()
            == in_window[np.argsort(-anchor_scores[in_window], kind="stable")][
                :10
            ].tolist()
        )
    n_candidates = scores.size * (1 if same_label else 2) / 3
    assert (
        sum(len(call.args[3]) for call in score_spy.call_args_list) < 0.1 * n_candidates
    )


@pytest.mark.parametrize("length", [46_000, 46_001, 46_341])
def test_scores_are_exact_around_int32_limit(length):
    points = make_points(
        np.array([[length, 0], [length, 0], [-length, 0], [1, 9]]),
        np.eye(2),
        np.zeros(4),
    )
    top_k = angular.top_k_in_windows(
        points.take(slice(1)),
        np.array([[-(2**62)]]),
        np.array([[2**62]]),
        points,
        3,
        True,
    )
    assert top_k[2].tolist() == [length**2, length, -(length**2)]


def test_ties_duplicates_and_edge_cases_match_brute_force_regardless_of_partitioning(
    spark, request
):
    rng = np.random.default_rng(1)
    # Integer multiples of 1/256 produce many tied scores, including some exactly on a window boundary.
    vectors = [
        *(rng.integers(-4, 5, (400, 3)) / 256).tolist(),
        *[[10 / 256, 0.0, 0.0]] * 200,
    ]
    vectors += [
        [0.0] * 3,
        [],
        [0.1],
        [-0.001, 0.02, 0.3, 9.0],
        None,
        [None, 1.0],
        [math.nan],
        [math.inf, 1.0],
    ] * 10
    labels = rng.choice([0, 0, 0, 1, 2, None], len(vectors)).tolist()
    rows = list(zip((rng.permutation(len(vectors)) - 100).tolist(), vectors, labels))
    rows += [
        *rows[:40],
        (None, [1.0], 0),
        (900, [1.0], 7),
        (909, [1.0], 8),
        (910, [-1.0], 8),
        (909, [0.01], 1),
    ]
    expected = brute_force_triplets(rows, 9)
    assert any(
        100 * negative_score == 90 * positive_score > 0
        for *_, positive_score, negative_score in expected
    )
    assert mine_triplets(spark, rows, 9) == expected
    request.getfixturevalue("partitioned")
    assert (
        mine_triplets(spark, rows, 9, MiningConfig(references=2, block_numbers=240))
        == expected
    )


def test_scores_are_exact_for_high_dimensional_vectors_with_large_norms(spark):
    rng = np.random.default_rng(2)
    vectors = rng.uniform(0, 10_000, (12, 1)) * rng.uniform(0.5, 1, (12, 30_000))
    rows = [
        (vec_id, vector, vec_id % 2) for vec_id, vector in enumerate(vectors.tolist())
    ]
    expected = brute_force_triplets(rows, 5)
    assert max(row[-1] for row in expected) > 2**53
    assert mine_triplets(spark, rows, 5) == expected


def test_raises_on_potential_score_overflow(spark):
    with pytest.raises(ValueError, match="vector 3 might not fit"):
        mine_triplets(spark, [(0, [1.0], 0), (3, [1e300], 1)], 100)


@pytest.mark.parametrize("rows", [[], [(0, [], 0), (1, [], 1)]])
def test_returns_no_triplets_without_rows_or_positives(spark, rows):
    assert mine_triplets(spark, rows, 100) == []


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_table_rows(sample_dir, "embeddings")]
    triplets_df = hard_negatives.mine_hard_negatives(
        queries.read_table(spark, sample_dir, "embeddings"), col("vec_id") % 10 == 0
    )
    assert collect_sorted_tuples(triplets_df) == brute_force_triplets(rows, 10) != []
