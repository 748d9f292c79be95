"""Blocked Bloom filters stored as DataFrame rows, so that Spark can build, store and probe them at any size.

Each filter is divided into 4 KB blocks, and all bits for a key fall in the same block (Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Probing is then a join on the block index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from perpupil.operators.groups import aggregate, attach, derive_columns, lookup_join

# Allocating 32 bits per key and setting BITS_PER_KEY bits for each gives a false positive rate of about 1e-6.
KEYS_PER_BLOCK = 1024
BITS_PER_KEY = 12

_BLOCK_BITS = 32_768


def build_bloom_filters(
    df: DataFrame, group_cols: Sequence[str], key_col: str
) -> DataFrame:
    """Build a Bloom filter over each group's keys.

    Returns the group columns, the group's row count (``members``), a ``block`` index and that block's ``bits``.
    ``df`` is scanned twice.
    """
    counted_df = attach(df.select(*group_cols, key_col), group_cols, members="count(*)")
    positions_df = counted_df.selectExpr(
        *group_cols,
        "members",
        f"{_block_index_expr(key_col)} AS block",
        f"explode({_bit_positions_expr(key_col)}) AS position",
    )
    return aggregate(
        positions_df,
        [*group_cols, "members", "block"],
        bits="bitmap_construct_agg(position)",
    )


def probe_bloom_filters(
    df: DataFrame, filters: DataFrame, group_cols: Sequence[str], key_col: str
) -> DataFrame:
    """Return the groups and keys that pass a filter for their group, plus any extra columns identifying the filter."""
    filter_sizes = filters.drop("block", "bits").distinct()
    probes = derive_columns(
        lookup_join(df.select(*group_cols, key_col), filter_sizes, group_cols, "inner"),
        block=_block_index_expr(key_col),
    )
    bit_is_set_expr = "getbit(int(conv(hex(substr(bits, int(position DIV 8) + 1, 1)), 16, 10)), int(position % 8)) = 1"
    joined_df = lookup_join(probes, filters, [*filter_sizes.columns, "block"], "inner")
    return joined_df.filter(
        f"forall({_bit_positions_expr(key_col)}, position -> {bit_is_set_expr})"
    ).drop("members", "block", "bits")


def _block_index_expr(key_col: str) -> str:
    return f"pmod(xxhash64({key_col}), ceil(members / {KEYS_PER_BLOCK}))"


def _bit_positions_expr(key_col: str) -> str:
    return f"array({', '.join(f'pmod(xxhash64({key_col}, {seed}), {_BLOCK_BITS})' for seed in range(BITS_PER_KEY))})"
