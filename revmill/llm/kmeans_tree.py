"""A hierarchical k-means tree with best-bin-first traversal.

Based on Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional data", 2014, with
bins ranked by their expected maximum inner product.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np

LLOYD_ITERATIONS = 10


class KMeansTree:
    """A k-means tree in which sibling nodes have consecutive ids and leaves are numbered depth first."""

    def __init__(
        self, sample: np.ndarray, population_size: int, leaf_points: int, branching: int
    ) -> None:
        """Recursively cluster the sample until no leaf has more than ``leaf_points`` sample points."""
        rng = np.random.default_rng(0)
        self._children: dict[int, range] = {}
        self._leaves: dict[int, int] = {}
        centroids, margins = [sample.mean(axis=0)], [0.0]
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            n_clusters = min(branching, math.ceil(len(points) / leaf_points))
            clusters = _run_kmeans(points, n_clusters, rng)
            if len(clusters) < 2:
                self._leaves[node] = len(self._leaves)
                continue
            self._children[node] = range(len(centroids), len(centroids) + len(clusters))
            stack += zip(self._children[node], clusters, strict=True)
            for cluster in clusters:
                # The score margin is the expected maximum of ``estimated_rows`` normal draws.
                estimated_rows = len(cluster) * population_size / len(sample)
                centroids.append(cluster.mean(axis=0))
                margins.append(
                    math.sqrt(
                        2 * math.log(1 + estimated_rows) * cluster.var(axis=0).mean()
                    )
                )
        self._centres = np.array(centroids)
        self._allowances = np.array(margins)

    @property
    def n_leaves(self) -> int:
        """The number of leaves. Leaf ids range from 0 to ``n_leaves - 1``."""
        return len(self._leaves)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id by descending to the nearest centroid at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if node in self._leaves:
                leaves[rows] = self._leaves[node]
            elif len(rows):
                children = self._children[node]
                nearest = children.start + _find_nearest_centroids(
                    vectors[rows], self._centres[children]
                )
                stack += [(child, rows[nearest == child]) for child in children]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a priority queue of unexplored branches."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node in self._leaves:
                yield self._leaves[node]
                continue
            children = self._children[node]
            child_slice = slice(children.start, children.stop)
            scores = (
                self._centres[child_slice] @ query
                + query_norm * self._allowances[child_slice]
            )
            for entry in zip((-scores).tolist(), children, strict=True):
                heapq.heappush(queue, entry)


def _run_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm and return the non-empty clusters. Identical points share a cluster."""
    if n_clusters < 2:
        return [points]
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(LLOYD_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        clusters = [
            points[labels == label] for label in np.flatnonzero(np.bincount(labels))
        ]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * (points @ centroids.T)).argmin(axis=1)
