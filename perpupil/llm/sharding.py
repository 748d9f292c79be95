"""Deterministic shuffling into shards, using a Feistel permutation of global row numbers.

A row's shuffled position is ``permutation(row_number)``; assigning positions round-robin gives its
shard and slot. No sort on a random key is needed, shard sizes differ by at most one row, and a data
loader can compute the row number for any slot without reading data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from perpupil.llm.arrays import combine_hashes
from perpupil.scratch import materialize

# monotonically_increasing_id() stores the row offset in these low bits and the partition ID above them.
_ROW_OFFSET_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded bijection of ``range(size)`` (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).

    The network's bit width is rounded up to an even number. Out-of-range values are passed through it
    again (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0
    layers: int = 8

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, range(self.layers))

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, range(self.layers)[::-1])

    def _walk(self, values: np.ndarray, rounds: range) -> np.ndarray:
        values = np.array(values).astype(np.uint64)
        if np.any(values >= self.size):
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted.")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], rounds)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, rounds: range) -> np.ndarray:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = np.uint64(2**half_bits - 1)
        round_keys = combine_hashes(
            np.full(self.layers, self.seed % 2**64, np.uint64),
            np.array(rounds, np.uint64),
        )
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (combine_hashes(right, key) & mask)
        return right << half_bits | left


def add_row_numbers(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a contiguous, zero-based ``row_number`` and return the result with its row count.

    Rows are ordered by ``order_by``, nulls first, then by a content hash, so the numbering is independent
    of the input partitioning. Range partitions are sorted and materialized in parallel, and only one count
    per partition is collected. Duplicate rows can span several partitions.
    """
    df = df.drop("row_number")
    data_cols = [f"c{index}" for index in range(len(df.columns))]
    sort_cols = [f"k{index}" for index in range(len(order_by))]
    keyed_df = df.select("*", *order_by).toDF(*data_cols, *sort_cols)
    keyed_df = keyed_df.withColumns(
        {
            "content": xxhash64(to_json(struct(*data_cols))),
            "copy": monotonically_increasing_id(),
        }
    )
    sorted_df = keyed_df.repartitionByRange(
        *sort_cols, "content", "copy"
    ).sortWithinPartitions(*sort_cols, "content")
    indexed_df = materialize(
        sorted_df.select(*data_cols, monotonically_increasing_id().alias("id")),
        "ordered",
    )

    partition_id = shiftright("id", _ROW_OFFSET_BITS).cast("int")
    row_offset = col("id") % 2**_ROW_OFFSET_BITS
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    partition_starts = [
        0,
        *accumulate(
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=-1) + 1)
        ),
    ]
    partition_start = from_json(lit(str(partition_starts)), "array<long>")[partition_id]
    return (
        indexed_df.select(*data_cols, partition_start + row_offset).toDF(
            *df.columns, "row_number"
        ),
        partition_starts[-1],
    )


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``row_number``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (contiguous from 0 within each shard).

    The shuffle is deterministic for the same rows and seed. Every row gets a unique slot, including
    duplicates and rows with nulls. Empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    numbered_df, row_count = add_row_numbers(df.drop("shard", "slot"), order_by)
    permutation = FeistelPermutation(row_count, seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    position = permute("row_number")
    return numbered_df.withColumns(
        {
            "shard": (position % shards).cast("int"),
            "slot": call_function("div", position, lit(shards)),
        }
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
