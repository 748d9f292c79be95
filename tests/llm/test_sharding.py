"""Tests that shard assignment is a permutation determined only by the input rows and the seed."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit

from perpupil.llm import queries
from perpupil.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    add_row_numbers,
    write_shards,
)
from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_documents,
    random_text,
)
from tests.support import collect_dicts, collect_tuples


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 255, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=-7)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == list(indices)
    assert list(permutation.backward(positions)) == list(indices)


def test_positions_are_uncorrelated_across_adjacent_indices_and_seeds():
    indices = np.arange(20_000)
    positions_a, positions_b = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    for pair in [
        (indices, positions_a),
        (positions_a[1:], positions_a[:-1]),
        (positions_a, positions_b),
        (indices % 8, positions_a % 8),
    ]:
        assert abs(np.corrcoef(*pair)[0, 1]) < 0.03


def test_large_permutation_supports_random_access():
    permutation = FeistelPermutation(3 * 10**12)
    positions = [0, 5, 3 * 10**12 - 1]
    assert list(permutation.forward(permutation.backward(positions))) == positions
    with pytest.raises(ValueError, match="Only numbers"):
        permutation.forward([-1])


def test_edge_case_rows_get_unique_slots_regardless_of_partitioning(spark):
    rows = [
        (None, None),
        (None, "a"),
        (1, ""),
        (2, "b"),
        (2, "c"),
        (3, random_text(1, 50_000)),
        *[(4, "same")] * 30,
    ]
    docs = make_documents(spark, rows).withColumns(
        {"shard": lit("old"), "tags": create_map(lit(1), lit(2))}
    )
    assigned = assign_shards(docs, 5, seed=3)
    assert collect_tuples(assigned, "slot", "shard") == [
        divmod(position, 5) for position in range(len(rows))
    ]
    assert_extra_columns_unchanged(collect_dicts(assigned))
    columns = ("doc_id", "text", "shard", "slot")
    assert collect_tuples(
        assign_shards(docs.repartition(7), 5, seed=3), *columns
    ) == collect_tuples(assigned, *columns)
    assert assign_shards(make_documents(spark, []), 5).isEmpty()


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered, count = add_row_numbers(
        spark.range(4000).select(lit(1).alias("doc_id")), ["doc_id"]
    )
    assert collect_tuples(numbered, "row_number") == [
        (row_number,) for row_number in range(count)
    ]
    assert len(numbered.inputFiles()) >= 4


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(make_documents(spark, [(n, f"text {n}") for n in range(50)]), 3),
        str(tmp_path / "shards"),
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    actual = [
        text for path in files for text in pq.read_table(path)["text"].to_pylist()
    ]
    assert actual == [
        f"text {n}" for n in FeistelPermutation(50).backward(range(1, 50, 3))
    ]


def test_sample_is_sharded_by_permuted_doc_id_rank(spark, sample, sample_texts):
    positions = FeistelPermutation(len(sample_texts)).forward(range(len(sample_texts)))
    expected = [
        (
            doc_id,
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
            "rows",
            position % 8,
            position // 8,
            None,
            row_number,
        )
        for row_number, ((doc_id, text), position) in enumerate(
            zip(sorted(sample_texts.items()), positions)
        )
    ]
    assert collect_tuples(queries.shuffled_shards(spark, sample)) == expected


def test_positions_match_pure_python_feistel_network(spark):
    size, half_bits, seed, modulus = 300, 5, 7, 2**64

    def mix(first: int, second: int) -> int:
        value = first * 0x9E3779B97F4A7C15 % modulus
        value = ((value ^ value >> 32) + second) * 0xBF58476D1CE4E5B9 % modulus
        return value ^ value >> 29

    def permute(index: int) -> int:
        left, right = divmod(index, 2**half_bits)
        for round_index in range(8):
            left, right = (
                right,
                left ^ mix(right, mix(seed, round_index)) % 2**half_bits,
            )
        position = right * 2**half_bits + left
        return position if position < size else permute(position)

    assigned = assign_shards(
        spark.range(size).toDF("doc_id"), shards=8, seed=seed
    ).select("doc_id", "slot", "shard")
    assert sorted(assigned.collect()) == [
        (doc_id, *divmod(permute(doc_id), 8)) for doc_id in range(size)
    ]
