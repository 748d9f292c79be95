"""Tests for Hamming and cosine nearest-neighbour search, compared with brute force on synthetic vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from perpupil.llm import queries
from perpupil.llm.hamming_search import find_nearest_codes, compute_sign_codes
from perpupil.llm.kmeans_tree import KMeansTree
from perpupil.llm.vector_search import build_index, find_nearest_vectors
from tests.llm.support import run_sql_definition
from tests.support import data_dir, make_df, collect_dicts, collect_tuples

CODES_SCHEMA = "vec_id long, code binary"
VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: dict, query_ids, k: int, distance_fn) -> list[tuple]:
    """Return (query_id, rank, vec_id, distance) for each query's k nearest neighbours by exhaustive search."""
    return [
        (query_id, rank, vec_id, distance)
        for query_id in sorted(query_ids)
        for rank, (distance, vec_id) in enumerate(
            sorted(
                (distance_fn(vectors[query_id], vector), vec_id)
                for vec_id, vector in vectors.items()
                if vec_id != query_id
            )[:k],
            1,
        )
    ]


def hamming(one: bytes, other: bytes) -> int:
    return (int.from_bytes(one) ^ int.from_bytes(other)).bit_count()


def negative_cosine(one: list[float], other: list[float]) -> float:
    return -math.sumprod(one, other) / (math.hypot(*one) * math.hypot(*other))


def compute_recall(results: list[dict], vectors: dict, query_ids) -> float:
    """Return recall@5, asserting that each query has five results with exact scores, ranked by score."""
    results = sorted(
        results, key=lambda row: (row["query_id"], -row["score"], row["vec_id"])
    )
    expected = brute_force_knn(vectors, query_ids, 5, negative_cosine)
    assert [(row["query_id"], row["rank"]) for row in results] == [
        row[:2] for row in expected
    ]
    for row in results:
        assert (
            abs(
                row["score"]
                + negative_cosine(vectors[row["query_id"]], vectors[row["vec_id"]])
            )
            < 1e-14
        )
    return len(
        {(row["query_id"], row["vec_id"]) for row in results}
        & {row[::2] for row in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def embeddings() -> dict[int, list[float]]:
    table = pq.read_table(f"{data_dir('sf0.1')}/embeddings.parquet")
    return dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))


def test_hamming_search_is_exact_for_duplicate_near_duplicate_and_random_codes(spark):
    rng = np.random.default_rng(1)
    bits = rng.random((6000, 48)) < 0.5
    bits[:1000], bits[1000:3000] = bits[0], bits[0] ^ (rng.random((2000, 48)) < 0.05)
    codes = dict(
        zip(rng.permutation(6000).tolist(), map(bytes, np.packbits(bits, axis=1)))
    )
    df = make_df(spark, CODES_SCHEMA, codes.items())
    neighbours = find_nearest_codes(
        df, df.filter("vec_id % 50 = 0"), k=7, cell_rows=400
    )
    assert collect_tuples(neighbours) == brute_force_knn(
        codes, range(0, 6000, 50), 7, hamming
    )


def test_hamming_search_ignores_invalid_codes_and_returns_all_when_fewer_than_k(spark):
    rows = [(1, b"\0"), (1, b"\0"), (1, b"\7"), (2, b"\xff"), (3, b"\xff")]
    rows += [(None, b"\0"), (4, None), (5, b""), (6, b"ab")]
    codes = make_df(spark, CODES_SCHEMA, rows).withColumns(
        {"cell": lit("extra"), "distance": lit("extra")}
    )
    expected = [
        (1, 1, 2, 8),
        (1, 2, 3, 8),
        (2, 1, 3, 0),
        (2, 2, 1, 8),
        (3, 1, 2, 0),
        (3, 2, 1, 8),
    ]
    assert collect_tuples(find_nearest_codes(codes, codes, k=5)) == expected
    assert find_nearest_codes(codes.limit(0), codes.limit(0), k=5).isEmpty()


def test_sign_codes_are_padded_to_whole_bytes(spark):
    vectors = make_df(
        spark, VECTORS_SCHEMA, [(1, [0.0, -1.0, 0.0, 0.0, 0.0, 2.0, -0.0, 1e-300, 3.0])]
    )
    assert collect_tuples(compute_sign_codes(vectors)) == [
        (1, bytes([0b00000101, 0b10000000]))
    ]


def test_sample_hamming_search_matches_brute_force_and_sql(spark, embeddings):
    codes = {
        vec_id: bytes(np.packbits(np.array(vector) > 0))
        for vec_id, vector in embeddings.items()
    }
    query_ids = [vec_id for vec_id in codes if vec_id % 50 == 0]
    neighbours = collect_tuples(queries.hamming_top_k(spark, data_dir("sf0.1")))
    assert (
        neighbours
        == brute_force_knn(codes, query_ids, 10, hamming)
        == run_sql_definition(data_dir("sf0.1"), "hamming_top_k")
    )


def test_best_bin_first_visits_every_leaf_once():
    points = np.random.default_rng(2).normal(size=(900, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = KMeansTree.fit(points, branching=3, leaf_size=10)
    visited_leaves = [leaf for leaf, _ in tree.best_bins(points[0])]
    assert (
        sorted(visited_leaves)
        == sorted(set(tree.leaf_of(points)))
        == list(range(tree.leaves))
    )
    assert tree.leaves > 27
    assert (
        KMeansTree.fit(np.tile(points[0], (100, 1)), branching=3, leaf_size=10).leaves
        == 1
    )


def test_clustered_vectors_need_few_leaf_visits_including_held_out_queries(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(40, 12))[rng.integers(40, size=3000)] + 0.15 * rng.normal(
        size=(3000, 12)
    )
    points[rng.permutation(3000)[:1000]] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = make_df(spark, VECTORS_SCHEMA, vectors.items())
    index = build_index(df, sample_rows=1000, branching=4, leaf_size=8)
    assert index.rows.count() == len(vectors)
    neighbours = collect_dicts(
        find_nearest_vectors(
            index,
            df.filter("vec_id % 10 = 0"),
            5,
            calibration_queries=100,
            cell_rows=50,
        )
    )
    assert compute_recall(neighbours, vectors, range(0, 3000, 10)) >= 0.9
    assert neighbours[0]["leaf_visits"] < index.leaves.count() / 5


def test_leaf_sizes_stay_bounded_at_10x_scale_and_held_out_recall_meets_target(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(6000, 6))
    points[::3] = points[0] + 0.01 * rng.normal(size=(2000, 6))
    vectors = dict(enumerate(points.tolist()))
    df = make_df(spark, VECTORS_SCHEMA, vectors.items())
    for num_rows in (600, 6000):
        index = build_index(
            df.filter(f"vec_id < {num_rows}"),
            sample_rows=300,
            branching=4,
            leaf_size=8,
            leaf_limit=60,
        )
        leaf_sizes = [
            count
            for (count,) in collect_tuples(
                index.rows.groupBy("tree", "leaf").count(), "count"
            )
        ]
        assert max(leaf_sizes) <= 60 and sum(leaf_sizes) == num_rows
    assert len(index.tiers) > 1
    neighbours = collect_dicts(
        find_nearest_vectors(
            index,
            df.filter("vec_id % 20 = 0"),
            5,
            calibration_queries=150,
            cell_rows=200,
        )
    )
    recall = compute_recall(neighbours, vectors, range(0, 6000, 20))
    metrics = neighbours[0]
    assert recall == pytest.approx(
        (metrics["calibrated_recall"] + metrics["held_out_recall"]) / 2
    )
    assert (
        metrics["held_out_recall"] >= 0.9
        and metrics["leaf_visits"] < len(leaf_sizes) / 20
    )


def test_oversized_leaf_of_parallel_vectors_is_not_split(spark):
    df = make_df(spark, VECTORS_SCHEMA, [(n, [2.0**n, 0.0]) for n in range(40)])
    index = build_index(df, branching=2, leaf_size=2, leaf_limit=8)
    assert len(index.tiers) == 1 and collect_tuples(index.leaves, "size") == [(40,)]


def test_vector_search_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [3.0, 4.0]),
        (0, [3.0, 4.0]),
        (5, [6.0, 8.0]),
        (4, [3.0, 4.0]),
        (3, [0.0, -1e300]),
        (3, [9.0, 9.0]),
    ]
    edge_case_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [1.0, 2.0, 3.0],
    ]
    df = make_df(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, (None, [3.0, 4.0]), *enumerate(edge_case_vectors, 10)],
    )
    df = df.withColumns({"leaf": lit("extra"), "rank": lit("extra")})
    neighbours = find_nearest_vectors(
        build_index(df), df.filter("vec_id = 0 OR vec_id >= 10"), k=5
    )
    assert collect_tuples(neighbours, "query_id", "rank", "vec_id", "score") == [
        (0, 1, 4, 1.0),
        (0, 2, 5, 1.0),
        (0, 3, 3, -0.8),
    ]
    for small_df in (df.limit(0), df.filter("vec_id = 0")):
        assert find_nearest_vectors(build_index(small_df), small_df, k=5).isEmpty()


def test_search_compares_only_vectors_of_same_dimension(spark):
    vectors_2d = [[1.0, 0.0], [1.0, 1.0], [-1.0, 1.0]]
    vectors_9d = [[1.0] * 9, [-1.0] * 9]
    df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors_2d + vectors_9d))
    expected = [(0, 1), (1, 0), (2, 1), (3, 4), (4, 3)]
    assert (
        collect_tuples(
            find_nearest_vectors(build_index(df), df, k=1), "query_id", "vec_id"
        )
        == expected
    )
    assert (
        collect_tuples(
            find_nearest_codes(compute_sign_codes(df), compute_sign_codes(df), k=1),
            "query_id",
            "vec_id",
        )
        == expected
    )


def test_sample_vector_search_meets_recall_target(spark, embeddings):
    neighbours = collect_dicts(queries.nearest_neighbours(spark, data_dir("sf0.1")))
    recall = compute_recall(
        neighbours, embeddings, [vec_id for vec_id in embeddings if vec_id % 50 == 0]
    )
    assert (
        recall == pytest.approx(neighbours[0]["calibrated_recall"]) and recall >= 0.95
    )
