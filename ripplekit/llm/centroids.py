"""In-memory part of a vector index: balanced cluster centroids and a graph for nearest-centroid search."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_BISECTION_STEPS = 8
_REFINEMENT_STEPS = 8
_NUM_NEIGHBOURS = 16
_POINTS_PER_BATCH = 1024


def fit_balanced_centroids(
    points: np.ndarray, n_clusters: int, seed: int = 0
) -> np.ndarray:
    """Fit centroids for clusters of roughly equal size. Centroids with adjacent ids are close to each other.

    Initializes with bisecting k-means using fixed split sizes, then refines with k-means iterations in which a
    cluster's assignment penalty grows as long as it is larger than average.
    """
    clusters = _bisect(points, n_clusters, np.random.default_rng(seed))
    centroids = np.stack([cluster.mean(axis=0) for cluster in clusters])
    penalties = np.zeros(n_clusters, points.dtype)
    for _ in range(_REFINEMENT_STEPS if n_clusters > 1 else 0):
        assignments, margins = [], []
        for batch in _split_into_batches(points):
            costs = _squared_distances(batch, centroids) + penalties
            assignments.append(costs.argmin(axis=1))
            margins.append(np.diff(np.partition(costs, 1, axis=1)[:, :2]))
        assignments = np.concatenate(assignments)
        sizes = np.bincount(assignments, minlength=n_clusters)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        penalties += (
            np.median(np.concatenate(margins))
            / 2
            * np.clip(sizes / sizes.mean() - 1, -1, 1)
        )
    return centroids


@dataclass(frozen=True)
class CentroidGraph:
    """Nearest-neighbour graph of centroids, with skip links at id offsets 1, 2, 4, ... to keep hop counts low."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> CentroidGraph:
        n = len(centroids)
        skip_offsets = 2 ** np.arange((n - 1).bit_length())
        degree = min(n, _NUM_NEIGHBOURS + len(skip_offsets) + 1)
        links = []
        for batch_ids in _split_into_batches(np.arange(n)):
            distances = _squared_distances(centroids[batch_ids], centroids)
            np.put_along_axis(
                distances, (batch_ids[:, None] + skip_offsets) % n, -np.inf, axis=1
            )
            links.append(
                np.argpartition(distances, degree - 1, axis=1)[:, :degree].copy()
            )
        return cls(centroids, np.concatenate(links))

    def nearest(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of each point's ``beam_width`` nearest centroids found by beam search."""
        results = [
            self._search(batch, min(beam_width, len(self.centroids)))
            for batch in _split_into_batches(points)
        ]
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized beam search. Each step expands the nearest unexpanded centroid in every point's beam."""
        beam = np.zeros((len(points), beam_width), np.int64)
        distances = np.full((len(points), beam_width), np.inf)
        seen, expanded = np.zeros((2, len(points), len(self.centroids)), bool)
        distances[:, 0], seen[:, 0] = (
            np.linalg.norm(points - self.centroids[0], axis=1),
            True,
        )
        active = np.arange(len(points))
        current = beam[:, 0]
        while len(active):
            expanded[active, current] = True
            neighbours = self.links[current]
            rows, columns = np.nonzero(~seen[active[:, None], neighbours])
            seen[active[:, None], neighbours] = True
            deltas = points[active[rows]] - self.centroids[neighbours[rows, columns]]
            candidate_distances = np.full(neighbours.shape, np.inf)
            candidate_distances[rows, columns] = np.sqrt(
                np.einsum("ij,ij->i", deltas, deltas)
            )

            candidate_distances = np.hstack([distances[active], candidate_distances])
            order = np.argsort(candidate_distances, axis=1, kind="stable")[
                :, :beam_width
            ]
            distances[active] = np.take_along_axis(candidate_distances, order, axis=1)
            beam[active] = np.take_along_axis(
                np.hstack([beam[active], neighbours]), order, axis=1
            )
            unexpanded = ~expanded[active[:, None], beam[active]]
            active = active[unexpanded.any(axis=1)]
            unexpanded = unexpanded[unexpanded.any(axis=1)]
            current = beam[active, unexpanded.argmax(axis=1)]
        return beam, distances


def _bisect(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    if n_clusters == 1:
        return [points]
    n_lower = n_clusters // 2
    split_index = len(points) * n_lower // n_clusters
    direction = rng.normal(size=points.shape[1]).astype(points.dtype)
    for _ in range(_BISECTION_STEPS):
        lower, upper = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = upper.mean(axis=0) - lower.mean(axis=0)
    return _bisect(lower, n_lower, rng) + _bisect(upper, n_clusters - n_lower, rng)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, math.ceil(len(rows) / _POINTS_PER_BATCH) or 1)
