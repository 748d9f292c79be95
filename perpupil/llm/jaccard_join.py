"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated.
2. Pivots cannot separate unrelated texts, which are all at distance 1, so the initial regions come from
   prefix filtering: two similar texts must share one of their rarest shingles, and each connected component
   of that relation forms a region. No similarity edge crosses these regions, and nothing is replicated.
3. A region too large for one task is recursively split by pivots into Voronoi regions, with texts near a
   boundary replicated across it; tasks continue splitting in memory (see ``voronoi``).
4. Pivots cannot split a dense cluster of near-duplicates, but they do connect it. Only the members not settled
   by a pivot are then compared with the cluster, in blocks. Pivots also cannot split texts that are connected
   only through shared passages. Those are compared only with texts that share one of their rare shingles.

Shingles are compared by their 64-bit hashes; no edge is lost to sampling, signatures or caps.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    size,
    when,
    xxhash64,
)

from perpupil.llm.blocks import meet_in_blocks
from perpupil.llm.columns import (
    fingerprint,
    has_words,
    join_attributes,
    text_or_empty,
    unique_column_name,
)
from perpupil.llm.shingles import find_shared_shingles
from perpupil.llm.voronoi import (
    MAX_LEVELS,
    MAX_SHARE_AFTER_SPLIT,
    PIVOT_CANDIDATES,
    JaccardSpace,
    Edges,
    ShingleSets,
    settled_bitmask,
)
from perpupil.operators.graph import connected_components
from perpupil.operators.groups import aggregate, attach, union_by_name
from perpupil.scratch import (
    materialize,
    materialize_with_cleanup,
    new_scratch_path,
    scratch_scope,
    write_and_read_back,
)

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Maximum shingles that a task compares at once. Each set adds an overhead of 256, which also bounds the set count.
REGION_CAPACITY = 2**19

# Replicating a set to one more task costs about as much as comparing this many pairs.
_PAIRS_PER_COPY = 64

_EDGE_SCHEMA = "node long, other long"
_SET_COLUMNS = ["cell", "node", "size", "marks", "shingles"]


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    capacity: int = REGION_CAPACITY,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the document's connected component.

    Two documents share an edge if their sets of ``shingle_size``-word shingles have a Jaccard similarity of at
    least ``min_percent`` percent. A shorter text is a single shingle. A null, empty or blank text has no shingles
    and no edges. Every row is a document, even if its id is null or duplicated; a group with only null ids gets
    a null id. Each text and its shingles must fit in one Python worker. Empty input gives empty output.
    """
    groups_df = _compute_duplicate_groups(
        docs_df, shingle_size, min_percent, capacity
    ).select("key", "n_shingles", "component_id")
    return join_attributes(docs_df, _text_fingerprint(), groups_df).withColumns(
        {
            "n_shingles": coalesce("n_shingles", lit(0)),
            "component_id": coalesce("component_id", col("doc_id").cast("long")),
        }
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    capacity: int = REGION_CAPACITY,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``: the one with the smallest id, nulls last.

    Survivors are chosen by id, and the decision is joined only to texts that have duplicates. The rows themselves
    are compared only if ids are not unique.
    """
    decision_col = unique_column_name(docs_df, "verdict")
    duplicates_df = _compute_duplicate_groups(
        docs_df, shingle_size, min_percent, capacity
    ).filter("copies > 1 OR NOT is_first")
    decisions_df = materialize(
        duplicates_df.selectExpr(
            "key", f"struct(is_first, first_id) AS {decision_col}"
        ),
        "contested-texts",
    )
    keep_condition = f"{decision_col} IS NULL OR {decision_col}.is_first AND {decision_col}.first_id <=> CAST(doc_id AS long)"
    survivors_df = (
        join_attributes(docs_df, _text_fingerprint(), decisions_df)
        .filter(keep_condition)
        .drop(decision_col)
    )
    return (
        survivors_df
        if docs_df.groupBy("doc_id").count().filter("count > 1").isEmpty()
        else _deduplicate_docs(survivors_df)
    )


def similar_pairs(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    capacity: int = REGION_CAPACITY,
) -> DataFrame:
    """Return each similar pair of distinct texts once, as ``doc_id`` and a larger ``other_id``.

    Identical texts are represented by their smallest id, and rows with a null id are excluded. A cluster of
    near-duplicates has quadratically many pairs, so prefer ``near_duplicate_groups`` when groups are enough.
    """

    def build_pairs() -> DataFrame:
        texts_df, sets_df = _build_shingle_sets(
            docs_df.filter(col("doc_id").isNotNull()), shingle_size, min_percent
        )
        edges_df = _find_similarity_edges(
            sets_df, JaccardSpace(min_percent, spanning=False), capacity
        )
        for endpoint in ("node", "other"):
            edges_df = edges_df.join(
                texts_df.selectExpr(
                    f"node AS {endpoint}", f"first_id AS {endpoint}_id"
                ),
                endpoint,
            )
        return edges_df.selectExpr(
            "least(node_id, other_id) AS doc_id",
            "greatest(node_id, other_id) AS other_id",
        )

    return materialize_with_cleanup(docs_df.sparkSession, "similar-pairs", build_pairs)


def _text_fingerprint() -> Column:
    return fingerprint(text_or_empty())


def _deduplicate_docs(docs_df: DataFrame) -> DataFrame:
    """Keep one row per id and text, treating all texts without words as equal."""
    window = Window.partitionBy(
        "doc_id", when(has_words(), _text_fingerprint())
    ).orderBy("text")
    row_number_col = unique_column_name(docs_df, "place")
    return (
        docs_df.withColumn(row_number_col, row_number().over(window))
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )


def _distinct_texts(docs_df: DataFrame) -> DataFrame:
    """Return the distinct non-blank texts, numbered in fingerprint order to spread out the long ones."""
    texts_df = aggregate(
        docs_df.filter(has_words()),
        ["text"],
        first_id="min(CAST(doc_id AS long))",
        copies="count(*)",
    )
    sorted_df = texts_df.withColumns(
        {"key": _text_fingerprint(), "n_bytes": octet_length("text")}
    ).sortWithinPartitions("key")
    return materialize(
        sorted_df.withColumn("node", monotonically_increasing_id()), "distinct-texts"
    )


def _build_shingle_sets(
    docs_df: DataFrame, shingle_size: int, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct text's metadata and shingles. The scratch copy of the texts is deleted before comparison."""
    spark = docs_df.sparkSession
    metadata_path = new_scratch_path(spark, "text-facts")
    sets_path = new_scratch_path(spark, "shingle-sets")
    with scratch_scope(spark):
        texts_df = _distinct_texts(docs_df)
        return write_and_read_back(
            texts_df.drop("text"), metadata_path
        ), write_and_read_back(
            find_shared_shingles(texts_df, shingle_size, min_percent), sets_path
        )


def _compute_duplicate_groups(
    docs_df: DataFrame, shingle_size: int, min_percent: int, capacity: int
) -> DataFrame:
    """Return each distinct text's ``key``, ``n_shingles``, ``component_id``, and whether it ``is_first`` in its group.

    ``copies`` is the number of rows with that text, and ``first_id`` is the smallest of their ids.
    """

    def build_groups() -> DataFrame:
        texts_df, sets_df = _build_shingle_sets(docs_df, shingle_size, min_percent)
        members_df = _assign_component_cells(
            _find_similarity_edges(
                sets_df, JaccardSpace(min_percent, spanning=True), capacity
            )
        )
        members_df = materialize(
            members_df.join(texts_df.select("node", "first_id", "key"), "node"),
            "group-members",
        )
        representatives_df = attach(
            members_df, ["cell"], first="min(struct(first_id IS NULL, first_id, key))"
        ).select("node", "first")
        metadata_df = texts_df.select("node", "first_id", "copies", "key").join(
            sets_df.select("node", "size"), "node"
        )
        return metadata_df.join(representatives_df, "node", "left").selectExpr(
            "key",
            "first_id",
            "copies",
            "size AS n_shingles",
            "coalesce(first.first_id, first_id) AS component_id",
            "coalesce(first.key = key, true) AS is_first",
        )

    return materialize_with_cleanup(
        docs_df.sparkSession, "near-duplicates", build_groups
    )


def _assign_component_cells(edges_df: DataFrame) -> DataFrame:
    """Return each node that has an edge, with the lowest node of its connected component as ``cell``."""
    components_df = connected_components(edges_df, [])
    return components_df.selectExpr(
        "explode(array(node, lowest)) AS node", "lowest AS cell"
    ).distinct()


def _prefix_shingles_expr(min_percent: int) -> str:
    """Return SQL that explodes a set's prefix into ``shingle`` rows. Similar sets must share a prefix shingle.

    The prefix omits the most common shingles, one fewer than the overlap required for a match.
    """
    return f"explode(slice(shingles, 1, int(size(shingles) - ({min_percent} * size + 99) DIV 100 + 1))) AS shingle"


def _build_initial_regions(sets_df: DataFrame, min_percent: int) -> DataFrame:
    """Group the sets into connected components by shared prefix shingles."""
    sets_df = sets_df.filter("size(shingles) > 0")
    edges_df = attach(
        sets_df.selectExpr("node", _prefix_shingles_expr(min_percent)),
        ["shingle"],
        other="min(node)",
    )
    return sets_df.join(_assign_component_cells(edges_df), "node").selectExpr(
        "*", "0L AS marks", "CAST(NULL AS long) AS parent_load"
    )


def _find_similarity_edges(
    sets_df: DataFrame, space: JaccardSpace, capacity: int
) -> DataFrame:
    regions_df = materialize(
        _build_initial_regions(sets_df, space.min_percent), "regions"
    )
    edge_dfs = []
    for level in count():
        loads_df = (
            regions_df.groupBy("cell")
            .agg(F.sum(_set_weight()).alias("load"))
            .filter(col("load") > capacity)
        )
        loads_df = materialize(loads_df, "region-loads")
        edge_dfs.append(
            _join_small_regions(
                regions_df.join(loads_df, "cell", "left_anti"), space, level
            )
        )
        if loads_df.isEmpty():
            return union_by_name(*edge_dfs)
        oversized_df = regions_df.join(loads_df, "cell")
        is_splittable = expr(
            f"{level} < {MAX_LEVELS} AND coalesce(load <= {MAX_SHARE_AFTER_SPLIT} * parent_load, true)"
        )
        if level:
            edge_dfs.append(
                _join_oversized_regions(
                    oversized_df.filter(~is_splittable),
                    space,
                    settled_bitmask(level - 1),
                    capacity,
                )
            )
            if oversized_df.filter(is_splittable).isEmpty():
                return union_by_name(*edge_dfs)
        regions_df = materialize(
            _split(oversized_df.filter(is_splittable), space, level, capacity),
            "regions",
        )
        edge_dfs.append(
            regions_df.filter("pivot >= 0").selectExpr("node", "pivot AS other")
        )


def _set_weight() -> Column:
    return size("shingles") + 256


def _edges_to_table(links: Iterable[Edges]) -> pa.Table:
    return pa.table(list(map(np.concatenate, zip(*links))), names=["node", "other"])


def _join_small_regions(
    regions_df: DataFrame, space: JaccardSpace, level: int
) -> DataFrame:
    def join_region(region: pa.Table) -> pa.Table:
        return _edges_to_table(space.join(ShingleSets.of(region), level))

    return (
        regions_df.select(*_SET_COLUMNS)
        .groupBy("cell")
        .applyInArrow(join_region, _EDGE_SCHEMA)
    )


def _join_oversized_regions(
    regions_df: DataFrame, space: JaccardSpace, settled_mask: int, capacity: int
) -> DataFrame:
    def compare_blocks(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        left = ShingleSets.of(left_block)
        right = ShingleSets.of(right_block)
        pair_mask = (left.marks & settled_mask != 0)[:, None] | (
            left.nodes[:, None] > right.nodes
        )
        return _edges_to_table([space.links(left, right, pair_mask)])

    unsettled_condition = f"marks & {settled_mask} = 0"
    members_df = _split_regions_by_prefix(
        regions_df.select(*_SET_COLUMNS), space.min_percent, unsettled_condition
    )
    return meet_in_blocks(
        members_df,
        members_df.filter(unsettled_condition),
        compare_blocks,
        _EDGE_SCHEMA,
        capacity,
        _set_weight(),
    ).distinct()


def _split_regions_by_prefix(
    regions_df: DataFrame, min_percent: int, unsettled_condition: str
) -> DataFrame:
    """Replace a region with its posting lists (the sets that share a prefix shingle) when that is cheaper.

    The shingles of a shared passage have identical posting lists, which are deduplicated by their hash
    (``circle``). No edge is lost either way.
    """
    cost_expr = (
        f"double(count(*)) * (count_if({unsettled_condition}) + {_PAIRS_PER_COPY})"
    )
    prefixes_df = regions_df.selectExpr(
        "cell", "node", "marks", _prefix_shingles_expr(min_percent)
    )
    needs_comparison = f"count(*) > 1 AND bool_or({unsettled_condition})"
    shingle_stats_df = aggregate(
        prefixes_df,
        ["cell", "shingle"],
        circle="bit_xor(xxhash64(cell, node))",
        work=cost_expr,
        needed=needs_comparison,
    )
    posting_lists_df = aggregate(
        shingle_stats_df.filter("needed"),
        ["cell", "circle"],
        shingle="min(shingle)",
        work="max(work)",
    )
    posting_lists_df = materialize(posting_lists_df, "circles")
    cost_delta_df = aggregate(
        union_by_name(
            posting_lists_df, aggregate(regions_df, ["cell"], work=f"-{cost_expr}")
        ),
        ["cell"],
        extra="sum(work)",
    )
    sparse_cells_df = materialize(
        cost_delta_df.filter("extra < 0").select("cell"), "sparse-regions"
    )

    assignments_df = prefixes_df.join(
        posting_lists_df.join(sparse_cells_df, "cell"), ["cell", "shingle"]
    ).select("cell", "node", "circle")
    subregions_df = materialize(
        regions_df.join(assignments_df, ["cell", "node"]).selectExpr(
            "circle AS cell", *_SET_COLUMNS[1:]
        ),
        "regions",
    )
    return union_by_name(
        regions_df.join(sparse_cells_df, "cell", "left_anti"), subregions_df
    )


def _split(
    regions_df: DataFrame, space: JaccardSpace, level: int, capacity: int
) -> DataFrame:
    """Split large regions block by block. Every block of a region gets the same small sample of pivot candidates."""

    def split_block(members: pa.Table, candidates: pa.Table) -> pa.Table:
        assigned_sets, subregion_ids, pivots = space.split(
            ShingleSets.of(members), ShingleSets.of(candidates.sort_by("node")), level
        )
        parent_columns = {
            name: pa.repeat(candidates[name][0], len(subregion_ids))
            for name in ("cell", "load")
        }
        return pa.table(
            {
                **parent_columns,
                **assigned_sets.columns(),
                "number": subregion_ids,
                "pivot": pivots,
            }
        )

    columns = [f"{name} AS {name}" for name in (*_SET_COLUMNS, "load")]
    num_blocks_expr = f"ceil(load / {capacity})"
    members_df = regions_df.selectExpr(
        *columns, f"pmod(xxhash64(node), {num_blocks_expr}) AS block"
    )
    sample_rank = row_number().over(
        Window.partitionBy("cell").orderBy(xxhash64("node", lit(level)), "node")
    )
    candidates_df = regions_df.withColumn("draw", sample_rank).filter(
        col("draw") <= PIVOT_CANDIDATES
    )
    candidates_df = candidates_df.selectExpr(
        *columns, f"explode(sequence(0L, {num_blocks_expr} - 1)) AS block"
    )
    schema = "cell long, load long, node long, size long, marks long, shingles array<long>, number long, pivot long"
    subregions_df = (
        members_df.groupBy("cell", "block")
        .cogroup(candidates_df.groupBy("cell", "block"))
        .applyInArrow(split_block, schema)
    )
    return subregions_df.withColumn("cell", xxhash64("cell", "number")).selectExpr(
        *_SET_COLUMNS, "pivot", "load AS parent_load"
    )
