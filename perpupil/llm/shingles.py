"""Word shingles and their document frequencies.

A corpus has about as many shingles as words, so they are counted in packed arrays rather than rows. Each
*chunk* of texts sends pre-aggregated shingle counts to each hash *bucket*, and receives the totals for
shingles that occur in more than one text. Even a very frequent shingle costs only one entry per chunk.
A chunk is a contiguous range of the stored table, so its counts are computed map-side, without shuffling texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from perpupil.llm.arrays import (
    changes,
    combine_hashes,
    flatten_list_array,
    sorted_distinct,
    to_list_array,
)
from perpupil.operators.groups import union_by_name
from perpupil.scratch import materialize

CHUNK_BYTES = 4 * 2**20
TEXT_BYTES_PER_BUCKET = 8 * 2**20
# Cogroup texts with their counts in this many passes, so only a fraction of them is in shuffle files at once.
NUM_PASSES = 3

_COUNTS_SCHEMA = "chunk long, bucket long, codes array<int>, counts array<int>"
_MAX_COUNT = 2**31 - 1


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words forms a single shingle.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    hashes = word_hashes
    for offset in range(1, min(width, len(word_hashes))):
        hashes = combine_hashes(hashes[:-1], word_hashes[offset:])
    return sorted_distinct(hashes.view(np.int64))


def find_shared_shingles(
    texts_df: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return each text's shingle set ``size`` and its shared ``shingles``, rarest first.

    Expects columns ``node``, ``text`` and ``n_bytes``. Shingles unique to one text are dropped, since they
    cannot contribute to an intersection. ``shingles`` is empty if less than ``min_percent`` of them remain,
    because the text then cannot reach that similarity with any other.

    The result is independent of row order and numbering. Chunks are balanced, and their packed arrays long,
    when the texts are stored in random order and numbered in storage order.
    """
    n_texts, total_bytes = texts_df.selectExpr(
        "count(*)", "greatest(sum(n_bytes), 1)"
    ).first()
    texts_per_chunk = math.ceil(n_texts * CHUNK_BYTES / total_bytes) or 1
    n_buckets = math.ceil(total_bytes / TEXT_BYTES_PER_BUCKET)

    def shingle_chunk(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return shingle hashes, tokens (bucket plus 32 hash bits) and set sizes. Token collisions only inflate counts."""
        shingle_sets = [
            hash_shingles(text, width) for text in chunk["text"].to_pylist()
        ]
        hashes = np.concatenate(shingle_sets)
        return (
            hashes,
            (hashes >> 32) % n_buckets << 32 | hashes & 0xFFFFFFFF,
            np.array([len(shingles) for shingles in shingle_sets]),
        )

    def count_chunk_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk_id, chunk in _iter_chunk_segments(batches):
            tokens, counts = np.unique(shingle_chunk(chunk)[1], return_counts=True)
            yield from _pack_counts(
                np.full(len(tokens), chunk_id), tokens, counts
            ).to_batches()

    def filter_shared_shingles(chunk: pa.Table, shared_counts: pa.Table) -> pa.Table:
        hashes, tokens, sizes = shingle_chunk(chunk)
        frequencies = _lookup_counts(tokens, shared_counts)
        text_indices = np.repeat(np.arange(len(sizes)), sizes)
        n_shared = np.bincount(text_indices[frequencies > 1], minlength=len(sizes))
        n_shared[100 * n_shared < min_percent * sizes] = 0
        selected = np.flatnonzero((frequencies > 1) & (n_shared[text_indices] > 0))
        selected = selected[np.lexsort((frequencies[selected], text_indices[selected]))]
        return pa.table(
            {
                "node": chunk["node"],
                "size": sizes,
                "shingles": to_list_array(hashes[selected], n_shared),
            }
        )

    chunked_df = texts_df.selectExpr(
        f"node DIV {texts_per_chunk} AS chunk", "node", "CAST(text AS binary) AS text"
    )
    partial_counts_df = chunked_df.drop("node").mapInArrow(
        count_chunk_tokens, _COUNTS_SCHEMA
    )
    shared_counts_df = materialize(
        partial_counts_df.groupBy("bucket").applyInArrow(
            _sum_shared_token_counts, _COUNTS_SCHEMA
        ),
        "shingle-counts",
    )
    n_passes = min(NUM_PASSES, n_buckets)

    def build_shingle_sets(pass_index: int) -> DataFrame:
        grouped_texts, grouped_counts = (
            df.filter(f"pmod(chunk, {n_passes}) = {pass_index}").groupBy("chunk")
            for df in (chunked_df, shared_counts_df)
        )
        return grouped_texts.cogroup(grouped_counts).applyInArrow(
            filter_shared_shingles, "node long, size long, shingles array<long>"
        )

    return union_by_name(
        build_shingle_sets(0),
        *(
            materialize(build_shingle_sets(pass_index), "shingle-sets")
            for pass_index in range(1, n_passes)
        ),
    )


def _iter_chunk_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Yield each run of consecutive rows with the same ``chunk``. A chunk split by the scan yields several segments."""
    slices = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise([*changes(batch["chunk"].to_numpy()), len(batch)])
    )
    for chunk_id, chunk_slices in groupby(
        slices, lambda batch_slice: batch_slice["chunk"][0].as_py()
    ):
        yield chunk_id, pa.Table.from_batches(chunk_slices)


def _sum_shared_token_counts(asked: pa.Table) -> pa.Table:
    chunk_ids, tokens, counts = _unpack_counts(asked)
    _, token_indices = np.unique(tokens, return_inverse=True)
    totals = np.minimum(np.bincount(token_indices, counts), _MAX_COUNT)[token_indices]
    return _pack_counts(chunk_ids[totals > 1], tokens[totals > 1], totals[totals > 1])


def _lookup_counts(tokens: np.ndarray, shared_counts: pa.Table) -> np.ndarray:
    """Look up each token's count in ``shared_counts``, defaulting to 1."""
    _, shared_tokens, counts = _unpack_counts(shared_counts)
    unique_tokens, first_indices = np.unique(shared_tokens, return_index=True)
    positions = np.searchsorted(unique_tokens, tokens)
    return np.where(
        np.append(unique_tokens, -1)[positions] == tokens,
        np.append(counts[first_indices], 1)[positions],
        1,
    )


def _pack_counts(
    chunk_ids: np.ndarray, tokens: np.ndarray, counts: np.ndarray
) -> pa.Table:
    group_starts = changes(chunk_ids, tokens >> 32)
    lengths = np.diff(group_starts, append=len(tokens))
    list_columns = {
        "codes": to_list_array(tokens.astype(np.int32), lengths),
        "counts": to_list_array(counts.astype(np.int32), lengths),
    }
    return pa.table(
        {
            "chunk": chunk_ids[group_starts],
            "bucket": tokens[group_starts] >> 32,
            **list_columns,
        }
    )


def _unpack_counts(
    packed_counts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes, lengths = flatten_list_array(packed_counts["codes"])
    chunk_ids, buckets = (
        np.repeat(packed_counts[name].to_numpy(), lengths)
        for name in ("chunk", "bucket")
    )
    return (
        chunk_ids,
        buckets << 32 | codes.view(np.uint32),
        flatten_list_array(packed_counts["counts"])[0],
    )
