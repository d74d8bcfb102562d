"""Tests for approximate nearest neighbour search."""

import math

import numpy as np

from ripplekit.llm import jobs, neighbours
from ripplekit.llm.centroids import CentroidGraph, fit_balanced_centroids
from tests.llm import brute_force

_VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def _make_blobs(n_points, n_blobs, dimension):
    rng = np.random.default_rng(n_points)
    centres = rng.normal(size=(n_blobs, dimension))
    points = centres[rng.integers(n_blobs, size=n_points)] + 0.3 * rng.normal(
        size=(n_points, dimension)
    )
    return points.astype(np.float32)


def _recall(result_rows, vectors, query_ids, k):
    """Validate each query's ranking and scores, then return recall@k."""
    n_hits = 0
    for query_id, exact_neighbours in brute_force.nearest(
        vectors, query_ids, len(vectors)
    ):
        actual = sorted(
            (row.rank, row.vec_id, row.score)
            for row in result_rows
            if row.query_id == query_id
        )
        retrieved_ids = {vec_id for _, vec_id, _ in actual}
        assert actual == [
            (rank, *match)
            for rank, match in enumerate(
                (pair for pair in exact_neighbours if pair[0] in retrieved_ids), 1
            )
        ]
        assert len(actual) == k
        n_hits += sum(vec_id in retrieved_ids for vec_id, _ in exact_neighbours[:k])
    return n_hits / (k * len(query_ids))


def test_recall_on_sample_data(spark, sample):
    vectors = {row["vec_id"]: row["embedding"] for row in sample["embeddings"]}
    result_rows = jobs.vector_neighbours(spark, sample.path).collect()
    assert (
        _recall(
            result_rows, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
        >= 0.9
    )


def test_clusters_are_balanced_on_skewed_data():
    points = np.vstack([_make_blobs(3000, 1, 8), 10 * _make_blobs(1000, 20, 8)])
    centroids = fit_balanced_centroids(points, 40)
    cluster_sizes = np.bincount(
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    )
    assert cluster_sizes.max() < 2.5 * len(points) / 40


def test_graph_search_finds_nearest_centroids():
    centroids, points = np.split(_make_blobs(1200, 12, 12), [1000])
    centroid_ids, _ = CentroidGraph.of(centroids).nearest(points, 16)
    assert (
        centroid_ids[:, 0]
        == np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    ).mean() > 0.97
