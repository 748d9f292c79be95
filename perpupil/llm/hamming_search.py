"""Exact nearest neighbour search over binary codes using multi-index hashing.

Codes are split into ``m`` segments, each of which serves as a lookup key. Two codes that differ in fewer
than ``m * (r + 1)`` bits differ in at most ``r`` bits in at least one segment. The search radius around a
query's keys therefore grows until its kth best verified distance is below that bound; no unseen code can then
be as close (Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing", 2014).

Each pass over the pending queries doubles the radius and is materialized. Only those queries are shuffled; the
hash tables keep the partitioning from :mod:`perpupil.llm.code_tables`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    inline_outer,
    isnotnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from perpupil.buckets import get_bucket_count
from perpupil.llm.arrays import top_k_per_group, concat_ranges
from perpupil.llm.code_tables import CodeTables, KeyLayout
from perpupil.llm.vectors import top_n_per_group, get_distinct_lengths, limit_duplicates
from perpupil.operators.groups import lookup_join, union_by_name
from perpupil.scratch import materialize

_MAX_PAIRS_PER_BATCH = 2**20
_HITS_SCHEMA = "code binary, distance int, vec_id long"


def compute_sign_codes(vectors_df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``code``, which has one bit per component (set if positive), padded to whole bytes."""
    bits_expr = "array_join(transform(slice(embedding, first, 8), x -> IF(x > 0, '1', '0')), '')"
    hex_bytes_expr = f"transform(sequence(1, size(embedding), 8), first -> lpad(conv(rpad({bits_expr}, 8, '0'), 2, 16), 2, '0'))"
    return vectors_df.selectExpr(
        "vec_id", f"unhex(array_join({hex_bytes_expr}, '')) AS code"
    )


def find_nearest_codes(
    codes_df: DataFrame, queries_df: DataFrame, k: int, cell_rows: int = 8192
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``distance``.

    Both inputs have ``vec_id`` and a binary ``code``. A query never matches its own id and is only compared with
    codes of the same length. Ties go to the smaller id. Rows with a null id, or a null or empty code, are ignored;
    if an id has several codes, the smallest is used. The result is empty if either input is empty.
    """

    def clean_codes(df: DataFrame) -> DataFrame:
        valid_df = df.filter("vec_id IS NOT NULL AND length(code) > 0")
        return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
            F.min("code").alias("code")
        )

    def search_by_length(length: int) -> DataFrame:
        index_subset_df, query_subset_df = (
            df.filter(F.length("code") == length) for df in (index_df, queries_df)
        )
        layout = KeyLayout.fitting(
            length,
            index_subset_df.count(),
            cell_rows,
            get_bucket_count(codes_df.sparkSession),
        )
        return _search(
            CodeTables.build(index_subset_df, layout, cell_rows),
            query_subset_df.select("code").distinct(),
            k + 1,
        )

    # Search each distinct query code once, fetching k + 1 neighbours because one may be the query itself.
    index_df = materialize(
        limit_duplicates(clean_codes(codes_df), "code", k + 1), "codes"
    )
    queries_df = materialize(
        clean_codes(queries_df).withColumnRenamed("vec_id", "query_id"), "queries"
    )
    hits_df = union_by_name(
        *map(
            search_by_length, get_distinct_lengths(queries_df, F.length("code")) or [1]
        )
    )
    neighbours = F.slice(
        F.filter("hits", lambda hit: hit["vec_id"] != col("query_id")), 1, k
    )
    ranked_df = lookup_join(queries_df, hits_df, ["code"], "inner").select(
        "query_id", posexplode(neighbours)
    )
    return ranked_df.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "col.distance"
    )


def _search(tables: CodeTables, query_codes_df: DataFrame, k: int) -> DataFrame:
    """Return ``hits`` for each distinct code: its k nearest neighbours as sorted (``distance``, ``vec_id``) structs."""
    layout = tables.layout
    total_bits = layout.segments * layout.key_bits
    kth_distance = coalesce(get("hits", k - 1)["distance"], lit(total_bits))
    required_radius = floor(kth_distance / layout.segments)

    pending_df = query_codes_df.withColumn(
        "hits", array().cast("array<struct<distance int, vec_id long>>")
    )
    completed_dfs, searched_radius = [], -1
    while not completed_dfs or not pending_df.isEmpty():
        radius = max(2 * searched_radius + 1, 1)
        probe_radius = least(required_radius, lit(radius))
        probes_df = pending_df.select(
            "code", kth_distance.alias("bound"), probe_radius.alias("radius")
        )
        new_hits_df = tables.probe(
            probes_df, _CellProber(layout, searched_radius, k), _HITS_SCHEMA
        )
        candidates_df = union_by_name(
            new_hits_df, pending_df.select("code", inline_outer("hits"))
        )
        top_k_df = top_n_per_group(
            candidates_df, "code", k, asc_nulls_last("distance"), "vec_id"
        )
        hits = sort_array(
            collect_list(when(isnotnull("vec_id"), struct("distance", "vec_id")))
        )
        state_df = materialize(top_k_df.groupBy("code").agg(hits.alias("hits")), "hits")
        completed_dfs.append(state_df.filter(required_radius <= radius))
        pending_df = state_df.filter(required_radius > radius)
        searched_radius = radius
    return union_by_name(*completed_dfs)


@dataclass(frozen=True)
class _CellProber:
    """Probes one cell for each query, at radii greater than ``searched`` and up to the query's own radius."""

    layout: KeyLayout
    searched: int
    k: int

    def __call__(self, members: pa.Table, visitors: pa.Table) -> pa.Table:
        layout = self.layout
        segment, prefix = divmod(members["cell"][0].as_py(), 2**layout.cell_bits)
        members = members.take(np.argsort(layout.keys(members["code"])[:, segment]))
        member_keys = layout.keys(members["code"])
        query_keys = layout.keys(visitors["code"])
        ids = members["vec_id"].to_numpy()
        sorted_keys = member_keys[:, segment] % 2**layout.inner_bits
        bounds = visitors["bound"].to_numpy()
        outer_keys, inner_keys = np.divmod(query_keys[:, segment], 2**layout.inner_bits)
        probe_params = np.column_stack(
            [np.bitwise_count(outer_keys ^ prefix), visitors["radius"].to_numpy()]
        )

        hits = []
        for prefix_distance, radius in np.unique(probe_params, axis=0).tolist():
            flip_masks = _bit_flip_masks(
                layout.inner_bits,
                self.searched + 1 - prefix_distance,
                radius - prefix_distance,
            )
            query_group = np.flatnonzero(
                (probe_params == (prefix_distance, radius)).all(axis=1)
            )
            batch_size = max(
                _MAX_PAIRS_PER_BATCH // max(len(flip_masks), member_keys.size), 1
            )
            for batch in np.split(
                query_group, range(batch_size, len(query_group), batch_size)
            ):
                probes = (inner_keys[batch, None] ^ flip_masks).ravel()
                starts = np.searchsorted(sorted_keys, probes)
                counts = np.searchsorted(sorted_keys, probes, side="right") - starts
                query_idx = np.repeat(np.repeat(batch, len(flip_masks)), counts)
                member_idx = concat_ranges(starts, counts)
                segment_distances = np.bitwise_count(
                    query_keys[query_idx] ^ member_keys[member_idx]
                )
                distances = segment_distances.sum(axis=1, dtype=np.int32)
                # To avoid duplicates, emit a pair only from the first segment with the minimum distance.
                candidates = np.flatnonzero(
                    (segment_distances.argmin(axis=1) == segment)
                    & (distances <= bounds[query_idx])
                )
                top_k = candidates[
                    top_k_per_group(
                        query_idx[candidates],
                        self.k,
                        distances[candidates],
                        ids[member_idx[candidates]],
                    )
                ]
                hits.append(
                    (query_idx[top_k], distances[top_k], ids[member_idx[top_k]])
                )
        query_idx, distances, hit_ids = map(np.concatenate, zip(*hits))
        return pa.table(
            {
                "code": visitors["code"].take(query_idx),
                "distance": distances,
                "vec_id": hit_ids,
            }
        )


@cache
def _bit_flip_masks(bits: int, fewest: int, most: int) -> np.ndarray:
    """Return all masks of width ``bits`` with between ``fewest`` and ``most`` bits set, inclusive."""
    combinations_by_count = (
        combinations(range(bits), count) for count in range(max(fewest, 0), most + 1)
    )
    return np.array(
        [
            sum(1 << bit for bit in positions)
            for combos in combinations_by_count
            for positions in combos
        ],
        dtype=np.int64,
    )
