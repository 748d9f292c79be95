"""A k-means tree that scales with its input table, stored as tiers of bounded-size subtrees.

Each subtree is fitted by a single task on a bounded sample. An oversized leaf becomes a subtree in the next
tier, so each tier multiplies the number of leaves by up to about a thousand. Subtrees are stored as DataFrame
rows keyed by path: vectors and queries are shuffled to them, and no subtree is collected or broadcast.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from perpupil.llm.arrays import to_list_array
from perpupil.llm.blocks import meet_in_blocks
from perpupil.llm.kmeans_tree import KMeansTree
from perpupil.llm.vectors import normalize_vectors, top_n_per_group
from perpupil.operators.groups import aggregate, derive_columns, union_by_name
from perpupil.scratch import materialize

# Each embedding dimension gets a separate root.
_ROOT_PATH_EXPR = "string(size(embedding))"
_SUBTREE_PATH_EXPR = "concat(tree, '/', leaf)"
_DISTINCT_VECTOR_COUNT_EXPR = "count(DISTINCT xxhash64(embedding))"
_LEAF_COLUMNS = ("leaf", "size", "before", "split")
_QUEUE_ENTRY_SCHEMA = (
    "distance double, tree string, leaf int, size long, before long, split boolean"
)
_QUEUE_SCHEMA = f"vec_id long, queue array<struct<{_QUEUE_ENTRY_SCHEMA}>>"
_ROWS_PER_BLOCK = 8192
_QUEUE_ENTRIES_PER_BATCH = 2**18


@dataclass(frozen=True)
class TieredTree:
    """A tiered k-means tree and the vectors it indexes.

    Attributes:
        tiers: One DataFrame per tier, roots first, with each subtree's path (``cell``), ``model`` and
            non-empty ``leaves``.
        leaves: Each final ``leaf`` of a ``tree``, with its distinct vector count (``size``) and the total size
            of the preceding final leaves in that tree (``before``).
        rows: Every ``vec_id`` and ``embedding``, with the ``tree``, ``leaf`` and ``before`` of its final leaf.
    """

    tiers: tuple[DataFrame, ...]
    leaves: DataFrame
    rows: DataFrame

    @classmethod
    def grow(
        cls,
        vectors: DataFrame,
        sample_rows: int,
        branching: int,
        leaf_size: int,
        leaf_limit: int,
    ) -> TieredTree:
        """Add tiers until every leaf has at most ``leaf_limit`` distinct vectors or cannot be split by k-means."""
        pending_df = derive_columns(vectors, tree=_ROOT_PATH_EXPR)
        tree_sizes = materialize(
            aggregate(pending_df, ["tree"], crowd=_DISTINCT_VECTOR_COUNT_EXPR), "roots"
        )
        tiers, final_leaves, final_rows = [], [], []
        while not tiers or not tree_sizes.isEmpty():
            models = materialize(
                _fit_subtrees(
                    _sample_distinct_vectors(pending_df, tree_sizes, sample_rows),
                    branching,
                    leaf_size,
                ),
                "subtrees",
            )
            assigned_df = materialize(
                _assign_to_leaves(pending_df, models), "filed-vectors"
            )
            leaves = materialize(
                _summarize_leaves(assigned_df, tree_sizes, leaf_limit), "leaves"
            )
            leaves_by_tree = aggregate(
                leaves,
                ["tree"],
                leaves=f"sort_array(collect_list(struct({', '.join(_LEAF_COLUMNS)})))",
            )
            tiers.append(
                materialize(
                    models.join(
                        leaves_by_tree.withColumnRenamed("tree", "cell"), "cell"
                    ),
                    "tier",
                )
            )
            joined_df = assigned_df.join(leaves, ["tree", "leaf"])
            final_leaves.append(leaves.filter("NOT split").drop("split"))
            final_rows.append(joined_df.filter("NOT split").drop("size", "split"))
            pending_df = joined_df.filter("split").selectExpr(
                "vec_id", "embedding", f"{_SUBTREE_PATH_EXPR} AS tree"
            )
            tree_sizes = leaves.filter("split").selectExpr(
                f"{_SUBTREE_PATH_EXPR} AS tree", "size AS crowd"
            )
        return cls(
            tuple(tiers), union_by_name(*final_leaves), union_by_name(*final_rows)
        )

    def nearest_leaves(self, queries: DataFrame, width: int) -> DataFrame:
        """Return a ``queue`` per ``vec_id`` with the ``width`` nearest final leaves found, nearest first.

        Each query's priority queue is carried between tiers as a single row. Every subtree in the queue is
        expanded by best-bin-first search and replaced with the resulting leaves.
        """

        def search_subtree(subtree: pa.Table, query_batch: pa.Table) -> pa.Table:
            model = _load_model(subtree)
            leaves = pa.Table.from_struct_array(subtree["leaves"][0].values)
            index_by_leaf = {
                leaf: index for index, leaf in enumerate(leaves["leaf"].to_pylist())
            }
            candidates = []
            for query_index, vector in enumerate(
                normalize_vectors(query_batch["embedding"])
            ):
                bins = (
                    (query_index, index_by_leaf[leaf], distance)
                    for leaf, distance in model.best_bins(vector)
                    if leaf in index_by_leaf
                )
                candidates += islice(bins, width)
            query_indices, leaf_indices, distances = map(np.array, zip(*candidates))
            entries = {
                "distance": distances,
                "tree": query_batch["cell"].take(query_indices),
            }
            entries = pa.table(
                entries
                | {name: leaves[name].take(leaf_indices) for name in _LEAF_COLUMNS}
            )
            queues = to_list_array(
                entries.to_struct_array().combine_chunks(), np.bincount(query_indices)
            )
            return pa.table({"vec_id": query_batch["vec_id"], "queue": queues})

        frontier_df = derive_columns(queries, cell=_ROOT_PATH_EXPR)
        carried_queues = []
        merge_queues_expr = (
            f"slice(sort_array(flatten(collect_list(queue))), 1, {width})"
        )
        for tier in self.tiers:
            tier_queues = meet_in_blocks(
                tier,
                frontier_df,
                search_subtree,
                _QUEUE_SCHEMA,
                max(_QUEUE_ENTRIES_PER_BATCH // width, 1),
            )
            queues = materialize(
                aggregate(
                    union_by_name(tier_queues, *carried_queues),
                    ["vec_id"],
                    queue=merge_queues_expr,
                ),
                "leaf-queues",
            )
            carried_queues = [
                derive_columns(queues, queue="filter(queue, entry -> NOT entry.split)")
            ]
            subtrees = queues.selectExpr(
                "vec_id", "inline(filter(queue, entry -> entry.split))"
            )
            frontier_df = subtrees.selectExpr(
                "vec_id", f"{_SUBTREE_PATH_EXPR} AS cell"
            ).join(queries, "vec_id")
        return queues


def _sample_distinct_vectors(
    vectors: DataFrame, tree_sizes: DataFrame, limit: int
) -> DataFrame:
    """Sample at most ``limit`` vectors per tree, deduplicated so that repeated vectors cannot dominate the sample."""
    sampled_df = derive_columns(
        vectors.join(tree_sizes, "tree"), draw="xxhash64(tree, embedding)"
    ).filter(f"pmod(draw, crowd) < {limit}")
    return top_n_per_group(
        sampled_df.select("tree", "draw", "embedding").distinct(), "tree", limit, "draw"
    )


def _fit_subtrees(samples: DataFrame, branching: int, leaf_size: int) -> DataFrame:
    def fit(sample: pa.Table) -> pa.Table:
        model = KMeansTree.fit(
            normalize_vectors(sample.sort_by("rank")["embedding"]), branching, leaf_size
        )
        return pa.table({"cell": sample["tree"][:1], "model": [pickle.dumps(model)]})

    return samples.groupBy("tree").applyInArrow(fit, "cell string, model binary")


def _load_model(subtree: pa.Table) -> KMeansTree:
    return pickle.loads(subtree["model"][0].as_py())


def _assign_to_leaves(vectors: DataFrame, models: DataFrame) -> DataFrame:
    def assign_batch(subtree: pa.Table, batch: pa.Table) -> pa.Table:
        leaves = _load_model(subtree).leaf_of(normalize_vectors(batch["embedding"]))
        return batch.select(columns).append_column("leaf", pa.array(leaves))

    columns = vectors.columns
    schema = f"{vectors.schema.toNullable().toDDL()}, leaf int"
    return meet_in_blocks(
        models,
        derive_columns(vectors, cell="tree"),
        assign_batch,
        schema,
        _ROWS_PER_BLOCK,
    )


def _summarize_leaves(
    assigned_df: DataFrame, tree_sizes: DataFrame, limit: int
) -> DataFrame:
    """Summarise the non-empty leaves.

    A leaf holding all of its tree's vectors is not marked ``split``, since splitting again would make no progress.
    """
    leaf_sizes = aggregate(
        assigned_df, ["tree", "leaf"], size=_DISTINCT_VECTOR_COUNT_EXPR
    ).join(tree_sizes, "tree")
    final_size = expr("IF(split, 0, size)")
    offset = (
        F.sum(final_size).over(Window.partitionBy("tree").orderBy("leaf")) - final_size
    )
    return (
        derive_columns(leaf_sizes, split=f"size > {limit} AND size < crowd")
        .withColumn("before", offset)
        .drop("crowd")
    )
