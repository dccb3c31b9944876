"""Tests for tree-based nearest-neighbour search against brute-force inner-product search."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from revmill.llm.kmeans_tree import KMeansTree
from revmill.llm.neighbours import IndexConfig, TreeIndex
from tests.llm.support import documents
from tests.support import collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"
SMALL_INDEX_CONFIG = IndexConfig(
    branching=6, leaf_rows=30, sample_values=20_000, shard_rows=100
)


def vectors(count: int) -> np.ndarray:
    """Generate loosely clustered vectors with varying norms, about a third of them identical."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(12, 16))[rng.integers(12, size=count)] + rng.normal(
        size=(count, 16)
    )
    points *= rng.lognormal(0, 0.4, size=(count, 1))
    points[rng.random(count) < 1 / 3] = points[0]
    return points.astype(np.float32).astype(np.float64)


def find_exact_neighbours(points: np.ndarray, k: int) -> list[tuple]:
    results = []
    for query_id in range(0, len(points), 5):
        scores = np.cumsum(points * points[query_id], axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return results


def search(spark, rows, k: int, config: IndexConfig = IndexConfig()) -> list[tuple]:
    embeddings_df = documents(spark, rows, EMBEDDING_SCHEMA).withColumns(
        {"id": lit("x"), "leaf": lit(0)}
    )
    return collect_sorted_rows(
        TreeIndex(embeddings_df, config).search(
            embeddings_df.filter("vec_id % 5 = 0"), k
        )
    )


def test_full_recall_matches_brute_force_with_ties(spark):
    points = vectors(900)
    actual = search(
        spark, enumerate(points.tolist()), 7, replace(SMALL_INDEX_CONFIG, recall=1.0)
    )
    assert actual == find_exact_neighbours(points, 7)


def test_meets_recall_target_for_queries_outside_calibration_set(spark):
    points = vectors(4_000)
    actual = search(
        spark,
        enumerate(points.tolist()),
        20,
        replace(SMALL_INDEX_CONFIG, calibration_queries=100),
    )
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in find_exact_neighbours(points, 20)
    }
    assert len(actual) == len(expected)
    assert (
        np.mean(
            [
                expected.get((query_id, vec_id)) == score
                for query_id, _, vec_id, score in actual
            ]
        )
        >= 0.9
    )


def test_meets_recall_target_with_more_clusters_than_sampled_rows(spark):
    rng, k = np.random.default_rng(6), 5
    points = rng.normal(size=(1_000, 64)).repeat(10, axis=0) + rng.normal(
        0, 0.2, (10_000, 64)
    )
    points = points.astype(np.float32).astype(np.float64)
    config = IndexConfig(sample_values=500 * 64, calibration_queries=80)
    actual = search(spark, enumerate(points.tolist()), k, config)
    query_ids = np.arange(0, len(points), 5)
    scores = points[query_ids] @ points.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    expected = dict(zip(query_ids, np.argpartition(scores, -k)[:, -k:], strict=True))
    assert len(actual) == k * len(query_ids)
    recall = np.mean(
        [vec_id in expected[query_id] for query_id, _, vec_id, _ in actual]
    )
    assert recall >= 0.9


def test_top_ranked_bins_contain_most_neighbours():
    points = np.unique(vectors(4_000), axis=0)
    tree = KMeansTree(points, len(points), leaf_points=30, branching=6)
    leaves = tree.assign(points)
    probe_order = {
        query_id: list(tree.best_bins(points[query_id]))
        for query_id in range(0, len(points), 5)
    }
    assert sorted(probe_order[0]) == list(range(tree.n_leaves))
    bin_ranks = [
        probe_order[query_id].index(leaves[vec_id])
        for query_id, _, vec_id, _ in find_exact_neighbours(points, 10)
    ]
    assert np.quantile(bin_ranks, 0.9) < tree.n_leaves / 4


def test_ignores_invalid_vectors(spark):
    rows = [
        (0, [1, 0]),
        (1, [2, 0]),
        (1, [2, 0]),
        (2, [-1, 1]),
        (3, [2, 5]),
        (None, [9, 9]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [1, 2, 3],
    ]
    rows += [(5 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    assert search(spark, rows, 20) == [(0, 1, 1, 2.0), (0, 2, 3, 2.0), (0, 3, 2, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1, 1])], [(1, [1, 1]), (2, [1, 2])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, 3) == []
