"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from flowlens.llm.kd_tree import KdTree
from flowlens.llm.neighbours import chi_square_quantile, find_nearest_neighbours, recall
from tests.llm.support import add_conflicting_columns
from tests.support import create_df, collect_rows

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(points, query_ids, k):
    rows = []
    for query_id in query_ids:
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return rows


@pytest.fixture(scope="module")
def points():
    return np.random.default_rng(0).standard_normal((6_000, 48)).astype(np.float32)


@pytest.mark.parametrize("size", [1, 9, 500])
def test_kd_tree_returns_all_points_by_ascending_distance(size):
    grid_points = np.random.default_rng(size).integers(0, 5, (size, 3)).astype(float)
    batches = KdTree(grid_points, leaf_points=4).nearest_first(np.ones(3))
    indices, squared_distances = map(np.concatenate, zip(*batches, strict=True))
    assert sorted(indices) == list(range(size))
    assert (
        squared_distances.tolist()
        == sorted(squared_distances)
        == ((grid_points[indices] - 1) ** 2).sum(axis=1).tolist()
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=1e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)


def test_full_confidence_is_exact_over_many_shards_and_blocks(spark, points):
    vectors = create_df(spark, SCHEMA, enumerate(points[:300].tolist()))
    queries = vectors.filter("vec_id % 10 = 0")
    neighbours = sorted(
        collect_rows(
            find_nearest_neighbours(vectors, queries, confidence=1, values_per_task=500)
        )
    )
    np.testing.assert_allclose(
        neighbours,
        brute_force_neighbours(points[:300], range(0, 300, 10), 10),
        rtol=1e-14,
    )


def test_recall_increases_with_confidence(spark, points):
    vectors = create_df(spark, SCHEMA, enumerate(points.tolist()))
    queries = vectors.filter("vec_id % 100 = 0")
    schema = "query_id long, rank int, vec_id long, score double"
    ground_truth = create_df(
        spark, schema, brute_force_neighbours(points, range(0, len(points), 100), 10)
    )
    assert recall(find_nearest_neighbours(vectors, queries), ground_truth) >= 0.95
    assert (
        0.2
        <= recall(
            find_nearest_neighbours(vectors, queries, confidence=0.2), ground_truth
        )
        < 0.8
    )


def test_recall_holds_when_later_rounds_are_bounded_by_kth_neighbour(spark, points):
    vectors = create_df(spark, SCHEMA, enumerate(points.tolist()))
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0"), values_per_task=3_000
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            points, range(0, len(points), 100), 10
        )
    }
    pairs = collect_rows(neighbours.select("query_id", "vec_id"))
    assert len(pairs) == len(ground_truth) and len(
        ground_truth.intersection(pairs)
    ) >= 0.95 * len(ground_truth)


def test_breaks_ties_and_deduplicates_across_search_rounds(spark):
    vectors = create_df(spark, SCHEMA, [(i // 2, [1.0, 2.0]) for i in range(2_000)])
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 1"), k=3, values_per_task=40
    )
    assert sorted(collect_rows(neighbours)) == [
        (1, 1, 0, 0.0),
        (1, 2, 2, 0.0),
        (1, 3, 3, 0.0),
    ]


def test_breaks_ties_by_lowest_id_among_many_identical_vectors(spark, points):
    vectors = create_df(
        spark, SCHEMA, [(vec_id, points[0].tolist()) for vec_id in range(12_000)]
    )
    neighbours = collect_rows(
        find_nearest_neighbours(vectors, vectors.filter("vec_id = 1"), k=3)
    )
    assert sorted(neighbours) == [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (1, 3, 3, 0.0)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_embeddings = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 1, 1],
    ]
    rows = [(1, [1, 0]), (1, [1, 0]), (2, [4, 4]), (2, [9, 9]), (None, [1, 0])]
    vectors = create_df(spark, SCHEMA, rows + list(enumerate(invalid_embeddings, 10)))
    vectors = add_conflicting_columns(
        vectors, ["shard", "block", "length", "score", "rank"]
    )
    assert sorted(collect_rows(find_nearest_neighbours(vectors, vectors))) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]


def test_empty_inputs_return_no_rows(spark):
    vectors = create_df(spark, SCHEMA, [(1, [1.0])])
    empty_df = create_df(spark, SCHEMA, [])
    assert (
        find_nearest_neighbours(empty_df, vectors).isEmpty()
        and find_nearest_neighbours(vectors, empty_df).isEmpty()
    )
