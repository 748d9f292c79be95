"""A hierarchical k-means tree over unit vectors, with best-bin-first search.

Based on Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import numpy as np

_ITERATIONS = 12
_MAX_DEPTH = 16


@dataclass(frozen=True)
class Branch:
    """An internal node with the centroids of its children. Each child is another branch or a leaf id."""

    centres: np.ndarray
    children: tuple[Branch | int, ...]


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree whose leaves are numbered left to right, so leaves with adjacent ids are close together."""

    root: Branch | int
    leaves: int
    dimensions: int

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
        """Split the sample with k-means until each node has at most ``2 * leaf_size`` rows, or only identical rows."""
        leaf_ids, rng = count(), np.random.default_rng(0)

        def build_subtree(points: np.ndarray, depth: int) -> Branch | int:
            if len(points) <= 2 * leaf_size or depth == _MAX_DEPTH:
                return next(leaf_ids)
            centroids = points[
                rng.choice(
                    len(points), min(branching, len(points) // leaf_size), replace=False
                )
            ]
            for _ in range(_ITERATIONS):
                labels = _distances(points, centroids).argmin(axis=1)
                clusters = [points[labels == label] for label in np.unique(labels)]
                centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
            if len(clusters) == 1:
                return next(leaf_ids)
            return Branch(
                centroids,
                tuple(build_subtree(cluster, depth + 1) for cluster in clusters),
            )

        return cls(build_subtree(sample, 0), next(leaf_ids), sample.shape[1])

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf id of each point, found by greedily descending to the nearest child."""
        leaf_ids = np.empty(len(points), np.int32)
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, Branch):
                nearest = _distances(points[indices], node.centres).argmin(axis=1)
                stack += [
                    (node.children[child], indices[nearest == child])
                    for child in np.unique(nearest)
                ]
            else:
                leaf_ids[indices] = node
        return leaf_ids

    def best_bins(self, point: np.ndarray) -> Iterator[tuple[int, float]]:
        """Yield every leaf with its distance, always expanding the queued node whose centroid is nearest."""
        tiebreaker = count()
        queue = [(0.0, next(tiebreaker), self.root)]
        while queue:
            node_distance, _, node = heappop(queue)
            if isinstance(node, Branch):
                for distance, child in zip(
                    _distances(point, node.centres).tolist(), node.children
                ):
                    heappush(queue, (distance, next(tiebreaker), child))
            else:
                yield node, node_distance


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distances from unit vectors to centroids."""
    return 1 + (centroids * centroids).sum(axis=1) - 2 * (points @ centroids.T)
