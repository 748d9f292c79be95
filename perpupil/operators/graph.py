"""Graph operators: connected components and greedy bipartite matching.

Connected components materializes every iteration to shared storage, which truncates lineage and
limits recomputation after an executor failure to one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from perpupil.operators.groups import aggregate, attach, derive_columns, lookup_join
from perpupil.scratch import materialize


def connected_components(edges: DataFrame, scope_keys: Sequence[str]) -> DataFrame:
    """Label each node of the undirected edges (``node``, ``other``) with its component's ``lowest`` node ID.

    Node IDs are local to ``scope_keys``. The lowest node of each component is omitted from the output. Uses
    the alternating large-star/small-star algorithm (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014), whose iteration count is logarithmic in path length.
    """
    oriented_edges = edges.filter("node != other").selectExpr(
        *scope_keys, "greatest(node, other) AS node", "least(node, other) AS other"
    )
    current_edges = materialize(oriented_edges.distinct(), "links")
    while not _is_star_forest(current_edges, scope_keys):
        current_edges = materialize(
            _small_star(_large_star(current_edges, scope_keys), scope_keys), "links"
        )
    return current_edges.withColumnRenamed("other", "lowest")


def _symmetrize_edges(edges: DataFrame, scope_keys: Sequence[str]) -> DataFrame:
    return edges.selectExpr(
        *scope_keys, "stack(2, node, other, other, node) AS (node, other)"
    )


def _is_star_forest(edges: DataFrame, scope_keys: Sequence[str]) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree one."""
    nodes = aggregate(
        _symmetrize_edges(edges, scope_keys),
        [*scope_keys, "node"],
        tangled="count(*) > 1 AND min(other) < node",
    )
    return nodes.filter("tangled").isEmpty()


def _large_star(edges: DataFrame, scope_keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = attach(
        _symmetrize_edges(edges, scope_keys), [*scope_keys, "node"], low="min(other)"
    )
    return neighbours.filter("other > node").selectExpr(
        *scope_keys, "other AS node", "least(node, low) AS other"
    )


def _small_star(edges: DataFrame, scope_keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = attach(edges, [*scope_keys, "node"], low="min(other)")
    return smaller_neighbours.selectExpr(
        *scope_keys, "IF(other = low, node, other) AS node", "low AS other"
    ).distinct()


def greedy_matching(
    candidates: DataFrame,
    scope_keys: Sequence[str],
    left_col: str,
    right_col: str,
    rank_col: str,
) -> DataFrame:
    """Select one-to-one matches by scanning distinct candidates in order, skipping already matched endpoints.

    Candidates are ordered by ``rank_col``, ``left_col``, ``right_col``, which must be non-null. Conflicts only
    occur within a connected component, so components are processed in parallel. Spark does the sorting and
    the scan streams: it holds only the current component's accepted matches in memory, not its candidates.
    """
    candidates = materialize(
        candidates.select(*scope_keys, rank_col, left_col, right_col), "candidates"
    )
    conflicts = attach(candidates, [*scope_keys, right_col], _rival=f"min({left_col})")
    components = connected_components(
        conflicts.selectExpr(*scope_keys, f"{left_col} AS node", "_rival AS other"),
        scope_keys,
    )
    grouped = lookup_join(
        candidates,
        components.selectExpr(*scope_keys, f"node AS {left_col}", "lowest AS _group"),
        [*scope_keys, left_col],
    )
    grouped = derive_columns(grouped, _group=f"coalesce(_group, {left_col})")
    component_key = [*scope_keys, "_group"]

    def select_matches(batches):
        current_component = None
        matched_left = set()
        matched_right = set()
        for batch in batches:
            mask = []
            for left_id, right_id, *component in zip(
                *(
                    batch[name].to_pylist()
                    for name in (left_col, right_col, *component_key)
                )
            ):
                if component != current_component:
                    current_component = component
                    matched_left = set()
                    matched_right = set()
                mask.append(
                    left_id not in matched_left and right_id not in matched_right
                )
                if mask[-1]:
                    matched_left.add(left_id)
                    matched_right.add(right_id)
            yield batch.filter(mask)

    ordered = grouped.repartition(*component_key).sortWithinPartitions(
        *component_key, rank_col, left_col, right_col
    )
    return ordered.mapInArrow(select_matches, ordered.schema).drop("_group")
