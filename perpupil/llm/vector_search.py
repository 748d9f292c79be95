"""Approximate nearest neighbour search by cosine similarity, using a k-means tree with calibrated recall.

Each vector is assigned to a leaf of bounded size. Ground-truth neighbours for a bounded sample of the queries
are computed by brute force over all rows. The number of leaves visited per query is increased until that sample
reaches the target recall, and is then used for all queries. A held-out sample, not used for tuning, estimates
the recall of the remaining queries. Search within a leaf is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, pmod, size, xxhash64

from perpupil.llm.arrays import top_k_per_group, flatten_list_array
from perpupil.llm.blocks import meet_in_blocks
from perpupil.llm.tiered_tree import TieredTree
from perpupil.llm.vectors import (
    top_n_per_group,
    get_distinct_lengths,
    scale_vectors,
    filter_valid_vectors,
    limit_duplicates,
)
from perpupil.operators.groups import derive_columns, union_by_name
from perpupil.scratch import materialize

_HIT_SCHEMA = "query_id long, vec_id long, tree string, leaf int, score double"
_INITIAL_QUEUE_WIDTH = 64
_QUEUE_GROWTH_FACTOR = 4
_VALUES_PER_BATCH = 2**20
# Upper bound on the rounding difference between a matrix product and a plain sum of products.
_ROUNDING_TOLERANCE = 1e-12


class _Calibration(NamedTuple):
    """The calibrated queue width and leaf visits per query, with the recall on the tuning and held-out samples."""

    width: int
    visits: int
    recall: float
    held_out_recall: float | None


def build_index(
    embeddings: DataFrame,
    sample_rows: int = 32_768,
    branching: int = 32,
    leaf_size: int = 32,
    leaf_limit: int = 1024,
) -> TieredTree:
    """Index the vectors that pass ``filter_valid_vectors`` into leaves of at most ``leaf_limit`` distinct vectors.

    Only leaves of parallel vectors can exceed the limit. Each subtree is fitted on a hash-based sample of at most
    ``sample_rows`` of its vectors, with about ``leaf_size`` sampled vectors per leaf. An empty input produces an
    index that returns no results.
    """
    vectors = materialize(filter_valid_vectors(embeddings), "vectors")
    return TieredTree.grow(vectors, sample_rows, branching, leaf_size, leaf_limit)


def find_nearest_vectors(
    index: TieredTree,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.95,
    calibration_queries: int = 512,
    cell_rows: int = 4096,
) -> DataFrame:
    """Find up to ``k`` approximate neighbours per query, excluding itself, nearest first with ties to the smaller id.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score`` (the exact cosine similarity in double precision), plus
    the calibration results: ``leaf_visits``, ``calibrated_recall`` and ``held_out_recall``. The last is measured on
    up to ``calibration_queries`` further queries, and is null if calibration used them all. Queries are compared
    only with vectors of the same dimension. A query that has no such vectors, or is dropped by
    ``filter_valid_vectors``, returns no rows.
    """
    queries = materialize(filter_valid_vectors(queries), "queries")
    candidates = materialize(
        limit_duplicates(index.rows, "embedding", k + 1), "candidates"
    )
    results = []
    for dim in get_distinct_lengths(queries, size("embedding")) or [0]:
        dim_candidates, dim_queries = (
            df.filter(size("embedding") == dim) for df in (candidates, queries)
        )
        calibration = _calibrate(
            index, dim_candidates, dim_queries, k, target_recall, calibration_queries
        )
        routes = _route_queries(
            index.nearest_leaves(dim_queries, calibration.width),
            calibration.visits,
            k,
            cell_rows,
        )
        hits = _search_leaves(
            dim_candidates, routes.join(dim_queries, "vec_id"), k, cell_rows
        )
        calibration_columns = {
            "leaf_visits": lit(calibration.visits),
            "calibrated_recall": lit(calibration.recall),
            "held_out_recall": lit(calibration.held_out_recall).cast("double"),
        }
        results.append(
            hits.select("query_id", "rank", "vec_id", "score").withColumns(
                calibration_columns
            )
        )
    return union_by_name(*results)


def _route_queries(
    queues: DataFrame, min_visits: int, k: int, cell_rows: int
) -> DataFrame:
    """Select each query's ``leaves``: the first ``min_visits``, plus any needed to cover ``k`` other rows.

    Adjacent leaves are grouped into one ``part`` of their ``tree``, so a query vector is shuffled once per part
    rather than once per leaf.
    """

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["queue"].flatten()
            query_indices = batch["queue"].value_parent_indices().to_numpy()
            sizes = entries.field("size").to_numpy()
            queue_starts = np.searchsorted(query_indices, query_indices)
            offsets = np.cumsum(sizes) - sizes
            visit_mask = (np.arange(len(query_indices)) - queue_starts < min_visits) | (
                offsets - offsets[queue_starts] <= k
            )
            group_keys = {
                "vec_id": batch["vec_id"].take(query_indices),
                "tree": entries.field("tree"),
                "part": entries.field("before").to_numpy() // cell_rows,
            }
            visited = pa.table({**group_keys, "leaf": entries.field("leaf")}).filter(
                visit_mask
            )
            parts = visited.group_by(list(group_keys), use_threads=False).aggregate(
                [("leaf", "list")]
            )
            yield from parts.rename_columns({"leaf_list": "leaves"}).to_batches()

    return queues.mapInArrow(
        route_partition, "vec_id long, tree string, part long, leaves array<int>"
    )


def _search_leaves(
    candidates: DataFrame, routes: DataFrame, k: int, cell_rows: int
) -> DataFrame:
    keyed_candidates = derive_columns(
        candidates, cell=f"concat(tree, ':', before div {cell_rows})"
    )
    keyed_queries = materialize(
        derive_columns(routes, cell="concat(tree, ':', part)").drop("tree", "part"),
        "visits",
    )

    def search_cell(candidate_batch: pa.Table, query_batch: pa.Table) -> pa.Table:
        query_leaves, leaf_counts = flatten_list_array(query_batch["leaves"])
        query_indices = np.repeat(np.arange(len(query_batch)), leaf_counts)
        candidate_leaves = candidate_batch["leaf"].to_numpy()
        comparison_groups = (
            (
                query_indices[query_leaves == leaf],
                np.flatnonzero(candidate_leaves == leaf),
            )
            for leaf in np.unique(candidate_leaves)
        )
        return _compute_top_k_hits(query_batch, candidate_batch, comparison_groups, k)

    return _rank_hits(
        meet_in_blocks(
            keyed_candidates, keyed_queries, search_cell, _HIT_SCHEMA, cell_rows
        ),
        k,
    )


def _sample_vectors(vectors: DataFrame, limit: int) -> pa.Table:
    """Sample at most ``limit`` rows, independently of partitioning. Rows are prefiltered by hash before sorting."""
    id_hash = xxhash64("vec_id")
    sampled_df = vectors.filter(pmod(id_hash, lit(max(vectors.count(), 1))) < limit)
    return sampled_df.orderBy(id_hash).limit(limit).toArrow()


def _calibrate(
    index: TieredTree,
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float,
    sample_size: int,
) -> _Calibration:
    """Widen the queue until a query sample reaches ``target_recall``, and determine the leaf visits required."""
    sample = _sample_vectors(queries, 2 * sample_size)
    width = max(_INITIAL_QUEUE_WIDTH, k + 1)
    if not len(sample):
        return _Calibration(width, 1, 1.0, None)
    ground_truth = materialize(
        _find_exact_neighbours(candidates, sample, k).selectExpr(
            "query_id AS vec_id", "tree", "leaf"
        ),
        "truth",
    )
    sample_df = candidates.sparkSession.createDataFrame(sample, queries.schema)
    position_expr = "array_position(transform(queue, entry -> struct(entry.tree, entry.leaf)), struct(tree, leaf))"
    while True:
        leaf_ranks = ground_truth.join(index.nearest_leaves(sample_df, width), "vec_id")
        leaf_ranks = leaf_ranks.selectExpr(
            "vec_id", f"coalesce(nullif({position_expr}, 0), double('inf')) AS turn"
        ).toArrow()
        tuning_mask = np.isin(
            leaf_ranks["vec_id"].to_numpy(), sample["vec_id"].to_numpy()[:sample_size]
        )
        tuning_ranks, held_out_ranks = (
            leaf_ranks["turn"].to_numpy()[mask] for mask in (tuning_mask, ~tuning_mask)
        )
        visits = np.sort(tuning_ranks)[
            : math.ceil(target_recall * len(tuning_ranks))
        ].max(initial=1)
        if visits <= width:
            recall = (
                float(np.mean(tuning_ranks <= visits)) if len(tuning_ranks) else 1.0
            )
            held_out_recall = (
                float(np.mean(held_out_ranks <= visits))
                if len(held_out_ranks)
                else None
            )
            return _Calibration(width, int(visits), recall, held_out_recall)
        width *= _QUEUE_GROWTH_FACTOR


def _find_exact_neighbours(
    candidates: DataFrame, sample: pa.Table, k: int
) -> DataFrame:
    broadcast_sample = candidates.sparkSession.sparkContext.broadcast(sample)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_indices = np.arange(len(broadcast_sample.value)), np.arange(len(batch))
            yield from _compute_top_k_hits(
                broadcast_sample.value, pa.table(batch), [all_indices], k
            ).to_batches()

    return _rank_hits(candidates.mapInArrow(brute_force_search, _HIT_SCHEMA), k)


def _compute_top_k_hits(
    queries: pa.Table, candidates: pa.Table, comparison_groups: Iterable[tuple], k: int
) -> pa.Table:
    """Return the top ``k`` hits per query, comparing within each (query indices, candidate indices) group.

    A matrix product selects a shortlist. Its rounding depends on row position, so the shortlist is
    rescored pairwise to give identical vectors identical scores in every task.
    """
    (left, left_norms), (right, right_norms) = scale_vectors(
        queries["embedding"]
    ), scale_vectors(candidates["embedding"])
    left_ids = queries["vec_id"].to_numpy()
    right_ids = candidates["vec_id"].to_numpy()
    hits = []
    for query_indices, candidate_indices in comparison_groups:
        candidate_matrix = (
            right[candidate_indices] / right_norms[candidate_indices, None]
        ).T
        batch_size = max(_VALUES_PER_BATCH // candidate_matrix.size, 1)
        for batch_indices in np.split(
            query_indices, range(batch_size, len(query_indices), batch_size)
        ):
            not_self = left_ids[batch_indices, None] != right_ids[candidate_indices]
            approx_scores = np.where(
                not_self,
                left[batch_indices]
                @ candidate_matrix
                / left_norms[batch_indices, None],
                -2,
            )
            kth_score = np.partition(
                approx_scores, -min(k, len(candidate_indices)), axis=1
            )[:, -min(k, len(candidate_indices)), None]
            rows, columns = np.nonzero(
                not_self & (approx_scores >= kth_score - _ROUNDING_TOLERANCE)
            )
            rows, columns = batch_indices[rows], candidate_indices[columns]
            scores = (left[rows] * right[columns]).sum(axis=1) / (
                left_norms[rows] * right_norms[columns]
            )
            top_k = top_k_per_group(rows, k, -scores, right_ids[columns])
            hits.append((rows[top_k], columns[top_k], scores[top_k]))
    rows, columns, scores = map(np.concatenate, zip(*hits))
    top_k = top_k_per_group(rows, k, -scores, right_ids[columns])
    hit_columns = {
        name: candidates[name].take(columns[top_k])
        for name in ("vec_id", "tree", "leaf")
    }
    return pa.table(
        {"query_id": left_ids[rows[top_k]], **hit_columns, "score": scores[top_k]}
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(hits, "query_id", k, desc("score"), "vec_id")
