"""Column expressions shared by the operators, and join helpers that avoid clashes with the caller's columns."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_or,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    element_at,
    flatten,
    lit,
    pmod,
    sequence,
    sha2,
    shiftright,
    size,
    struct,
    substring,
    transform,
    translate,
    unhex,
    xxhash64,
    zeroifnull,
    zip_with,
)

ASCII_WHITESPACE = " \t\n\v\f\r"

_PREFIX_SUM_BLOCK_SIZE = 64

# The key bitmap uses about 16 bits per key and is capped at 2 MB.
_KEYS_PER_BITMAP_WORD = 4
_MAX_BITMAP_WORDS = 2**18


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def has_words() -> Column:
    """Return whether ``text`` contains anything other than ASCII whitespace."""
    return btrim(text_or_empty(), lit(ASCII_WHITESPACE)) != ""


def document_key() -> Column:
    """Return a composite key of id and text hash, which distinguishes documents with null or duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("version"),
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase only the ASCII letters A to Z."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash, enough to avoid collisions among trillions of texts."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if it is referenced per array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def cumulative_sum(array_col: Column) -> Column:
    """Return the cumulative sums of a non-empty array, computed in blocks to stay efficient on long arrays."""

    def running_totals(start: Column, values: Column) -> Column:
        return aggregate(
            values,
            array(start),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        return transform(
            sequence(lit(1), size(values), lit(_PREFIX_SUM_BLOCK_SIZE)),
            lambda pos: F.slice(values, pos, _PREFIX_SUM_BLOCK_SIZE),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        zero = lit(0).cast("long")
        block_sums = transform(
            blocks, lambda block: aggregate(block, zero, lambda acc, x: acc + x)
        )
        offsets = F.slice(running_totals(zero, block_sums), 1, size(blocks))
        return flatten(
            zip_with(
                offsets,
                blocks,
                lambda offset, block: F.slice(
                    running_totals(offset, block), 2, _PREFIX_SUM_BLOCK_SIZE
                ),
            )
        )

    return bind_once(bind_once(array_col, split_into_blocks), accumulate_blocks)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_columns = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_columns:
        continue
    return name


def join_attributes(
    df: DataFrame, key: Column, attributes_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``attributes_df`` where its ``key`` column equals the expression, replacing columns of the same name."""
    join_key = unique_column_name(df, "key")
    attribute_columns = [column for column in attributes_df.columns if column != "key"]
    return (
        df.withColumn(join_key, key)
        .drop(*attribute_columns)
        .join(attributes_df.withColumnRenamed("key", join_key), join_key, how)
        .drop(join_key)
    )


def join_sparse_attributes(
    df: DataFrame,
    key: Column,
    attributes_df: DataFrame,
    max_words: int = _MAX_BITMAP_WORDS,
) -> DataFrame:
    """Left join like ``join_attributes``, for materialized attributes that many rows lack. ``df`` is scanned twice.

    The attributes grow with the input, so only a bounded bitmap of their hashed keys is broadcast. Rows whose
    bit is unset skip the shuffle. A saturated bitmap sends more rows into the join but does not change the result.
    """
    num_words = min(attributes_df.count() // _KEYS_PER_BITMAP_WORD + 1, max_words)
    mask_col = unique_column_name(df, "mask")

    def word_index(value: Column) -> Column:
        return pmod(shiftright(xxhash64(value), 6), lit(num_words))

    def bit_mask(value: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), xxhash64(value).bitwiseAND(63).cast("int")
        )

    key_bits_df = attributes_df.select(
        word_index(col("key")).alias("key"), bit_mask(col("key")).alias(mask_col)
    )
    with_mask_df = join_attributes(
        df,
        word_index(key),
        broadcast(key_bits_df.groupBy("key").agg(bit_or(mask_col).alias(mask_col))),
    )
    might_match = zeroifnull(mask_col).bitwiseAND(bit_mask(key)) != 0
    null_attributes = {
        field.name: lit(None).cast(field.dataType)
        for field in attributes_df.schema
        if field.name != "key"
    }
    joined_df = join_attributes(
        with_mask_df.filter(might_match).drop(mask_col),
        key,
        attributes_df.hint("shuffle_hash"),
    )
    return joined_df.union(
        with_mask_df.filter(~might_match)
        .drop(mask_col, *null_attributes)
        .withColumns(null_attributes)
    )
