"""Pivot-based partitioning and pairwise comparison of shingle sets for the Jaccard similarity join.

Jaccard distance is a metric. If two sets are within ``radius`` of each other but have different nearest
pivots, the triangle inequality puts each within twice the radius of being nearest to the other's
pivot. Each set is therefore assigned to the region of its nearest pivot, and replicated to any later region
whose window it falls in; every close pair is then compared in exactly one region (Jacox and Samet, "Metric
Space Similarity Joins", 2008; Silva and Reed, "Exploiting MapReduce-based Similarity Joins", 2012).

Most shingle sets do not overlap any pivot and would fall in every window. Pivot regions are therefore capped
at a fixed radius, and sets outside all of them go to a final outlier region and are never replicated.

A set's ``marks`` bitmask has two bits per level, and two sets that share a bit need not be compared: either both
are replicas and are compared elsewhere, or both are *settled*, known to be connected through the region's pivot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from perpupil.llm.arrays import (
    combine_hashes,
    flatten_list_array,
    concat_ranges,
    sorted_distinct,
    to_list_array,
)

MAX_LEVELS = 30
PIVOT_CANDIDATES = 24
# Stop splitting once a split leaves more than this fraction of a region together.
MAX_SHARE_AFTER_SPLIT = 0.8

_PIVOT_RADIUS = 0.5
_MAX_LEAF_SETS = 48
_MAX_MATRIX_CELLS = 2**22
_ROUNDING_TOLERANCE = 1e-9

Edges = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ShingleSets:
    """A columnar batch of shingle sets. ``sizes`` includes shingles that were pruned for occurring in only one set."""

    nodes: np.ndarray
    sizes: np.ndarray
    marks: np.ndarray
    shingles: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> ShingleSets:
        """Build from an Arrow table with ``node``, ``size``, ``marks`` and ``shingles`` columns."""
        return cls(
            *(table[name].to_numpy() for name in ("node", "size", "marks")),
            *flatten_list_array(table["shingles"]),
        )

    def columns(self) -> dict:
        """Return the ``node``, ``size``, ``marks`` and ``shingles`` columns as a dict."""
        shingles = to_list_array(self.shingles, self.lengths)
        return {
            "node": self.nodes,
            "size": self.sizes,
            "marks": self.marks,
            "shingles": shingles,
        }

    def take(self, indices: np.ndarray) -> ShingleSets:
        """Return the sets at the given indices."""
        shingle_indices = concat_ranges(
            (np.cumsum(self.lengths) - self.lengths)[indices], self.lengths[indices]
        )
        return ShingleSets(
            self.nodes[indices],
            self.sizes[indices],
            self.marks[indices],
            self.shingles[shingle_indices],
            self.lengths[indices],
        )


def settled_bitmask(level: int) -> int:
    """Return the bit that flags sets found to be connected to their region's pivot by the split at ``level``."""
    return 2 << 2 * level


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component, given ``src``-``dst`` edges."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


@dataclass(frozen=True)
class JaccardSpace:
    """Links sets whose Jaccard similarity is at least ``min_percent``.

    If ``spanning`` is set, edges that are redundant for connectivity are skipped.
    """

    min_percent: int
    spanning: bool

    def join(self, sets: ShingleSets, level: int) -> Iterator[Edges]:
        """Yield the edges within an in-memory region, splitting it recursively while that saves enough comparisons."""
        num_sets = len(sets.nodes)
        if num_sets > _MAX_LEAF_SETS and level < MAX_LEVELS:
            candidate_indices = np.argsort(
                combine_hashes(sets.nodes.view(np.uint64), np.uint64(level))
            )[:PIVOT_CANDIDATES]
            assigned_sets, regions, pivot_nodes = self.split(
                sets, sets.take(candidate_indices), level
            )
            if (np.bincount(regions) ** 2).sum() <= (
                MAX_SHARE_AFTER_SPLIT * num_sets
            ) ** 2:
                yield assigned_sets.nodes[pivot_nodes >= 0], pivot_nodes[
                    pivot_nodes >= 0
                ]
                for region in np.unique(regions):
                    yield from self.join(
                        assigned_sets.take(np.flatnonzero(regions == region)), level + 1
                    )
                return
        yield self.links(sets, sets, sets.nodes[:, None] > sets.nodes)

    def links(
        self, left: ShingleSets, right: ShingleSets, pair_mask: np.ndarray
    ) -> Edges:
        """Return edges for pairs in ``pair_mask`` that share no mark bit and whose exact similarity meets the threshold."""
        rows, columns = np.nonzero(
            pair_mask
            & (left.marks[:, None] & right.marks == 0)
            & self._compare(left, right)[0]
        )
        if not self.spanning:
            return left.nodes[rows], right.nodes[columns]
        nodes, node_indices = np.unique(
            np.concatenate([left.nodes, right.nodes]), return_inverse=True
        )
        roots = nodes[
            label_components(
                len(nodes), node_indices[rows], node_indices[len(left.nodes) + columns]
            )
        ]
        return nodes[nodes != roots], roots[nodes != roots]

    def split(
        self, sets: ShingleSets, candidates: ShingleSets, level: int
    ) -> tuple[ShingleSets, np.ndarray, np.ndarray]:
        """Partition the sets into regions around pivots chosen deterministically from ``candidates``.

        Returns the sets including replicas, the region of each, and its pivot's node if it is settled, otherwise -1.
        """
        radius = 1 - self.min_percent / 100
        linked_candidates, candidate_distances = self._distances(candidates, candidates)
        pivots: list[int] = []
        for candidate in np.argsort(candidate_distances.sum(axis=1), kind="stable"):
            if (candidate_distances[candidate, pivots] > 2 * radius).all():
                pivots.append(candidate)

        linked, distances = self._distances(sets, candidates)
        pivot_distances = distances[:, pivots]
        min_distance = pivot_distances.min(axis=1, keepdims=True)
        primary_region = np.where(
            min_distance[:, 0] <= _PIVOT_RADIUS,
            pivot_distances.argmin(axis=1),
            len(pivots),
        )
        near_pivot_region = (
            pivot_distances
            <= np.minimum(min_distance + radius, _PIVOT_RADIUS)
            + radius
            + _ROUNDING_TOLERANCE
        )
        near_outlier_region = (
            min_distance >= _PIVOT_RADIUS - radius - _ROUNDING_TOLERANCE
        )
        is_primary_or_later = np.arange(len(pivots) + 1) >= primary_region[:, None]
        rows, regions = np.nonzero(
            np.hstack([near_pivot_region, near_outlier_region]) & is_primary_or_later
        )

        components = label_components(
            len(candidates.nodes), *np.nonzero(linked_candidates)
        )
        connected_to_pivot = linked @ (
            components[:, None] == np.append(components[pivots], -1)
        )
        is_settled = connected_to_pivot[rows, regions] & self.spanning
        marks = (
            sets.marks[rows]
            | (regions != primary_region[rows]) * (1 << 2 * level)
            | is_settled * settled_bitmask(level)
        )
        pivot_nodes = np.where(
            is_settled, np.append(candidates.nodes[pivots], -1)[regions], -1
        )
        return replace(sets.take(rows), marks=marks), regions, pivot_nodes

    def _compare(
        self, left: ShingleSets, right: ShingleSets
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the pairs that meet the threshold, using integer arithmetic, and the intersection sizes."""
        overlap = _intersection_sizes(left, right)
        threshold = (
            self.min_percent * left.sizes[:, None] + self.min_percent * right.sizes
        )
        return (100 + self.min_percent) * overlap >= threshold, overlap

    def _distances(
        self, left: ShingleSets, right: ShingleSets
    ) -> tuple[np.ndarray, np.ndarray]:
        linked, overlap = self._compare(left, right)
        return linked, 1 - overlap / (left.sizes[:, None] + right.sizes - overlap)


def _intersection_sizes(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over bounded chunks of shared shingles."""
    shared_shingles = np.intersect1d(
        sorted_distinct(left.shingles),
        sorted_distinct(right.shingles),
        assume_unique=True,
    )
    sizes = np.zeros((len(left.nodes), len(right.nodes)), np.int64)
    if not len(shared_shingles):
        return sizes
    chunk_size = max(_MAX_MATRIX_CELLS // max(sizes.shape), 1)
    for left_matrix, right_matrix in zip(
        _iter_incidence_matrices(left, shared_shingles, chunk_size),
        _iter_incidence_matrices(right, shared_shingles, chunk_size),
    ):
        sizes += (left_matrix @ right_matrix.T).astype(np.int32)
    return sizes


def _iter_incidence_matrices(
    sets: ShingleSets, shingles: np.ndarray, chunk_size: int
) -> Iterator[np.ndarray]:
    columns = np.searchsorted(shingles[:-1], sets.shingles)
    is_present = shingles[columns] == sets.shingles
    rows = np.repeat(np.arange(len(sets.nodes)), sets.lengths)[is_present]
    columns = columns[is_present]
    for start in range(0, len(shingles), chunk_size):
        matrix = np.zeros(
            (len(sets.nodes), min(chunk_size, len(shingles) - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        yield matrix
