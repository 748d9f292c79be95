"""Executor-side steps of suffix-array deduplication: assign suffixes to buckets and sort the buckets.

A suffix's bucket key is its *anchor* (a minimizer): the minimum hash over the short substrings of its first
``length`` bytes. Suffixes with the same ``length``-byte prefix have the same anchor. Unlike a prefix, an anchor
is also shared by long *runs* of adjacent suffixes, so each run can be shuffled as a single *snippet* of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from perpupil.llm.arrays import (
    changes,
    combine_hashes,
    concat_ranges,
    sliding_uint64_view,
)
from perpupil.llm.suffix_sort import DifferenceCoverSample

RUN_SCHEMA = "doc_id long, version long, start long, anchor long, offset int, suffixes int, periodic boolean"
REPEAT_SCHEMA = "doc_id long, version long, start long, suffixes long, content binary"

_CHUNK_SIZE = 2**16
_BLOCK_BYTES = 2**18


def anchor_runs(
    batches: Iterator[pa.RecordBatch], length: int, width: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Split the suffixes of each ``content`` into runs that share an anchor of ``width`` bytes.

    A run is ``periodic`` if its anchor recurs within it, meaning the run may contain a repeat of itself.
    """
    for batch in batches:
        runs = []
        for row_index, content in enumerate(batch["content"].to_pylist()):
            for start in range(0, len(content) - length + 1, _CHUNK_SIZE):
                chunk = np.frombuffer(content, np.uint8)[
                    start : start + _CHUNK_SIZE + length - 1
                ]
                anchors, offsets, suffix_counts, is_periodic = _compute_anchor_runs(
                    chunk, length, width, seed
                )
                runs.append(
                    (
                        np.full(len(anchors), row_index),
                        anchors,
                        offsets + start,
                        suffix_counts,
                        is_periodic,
                    )
                )
        if runs:
            row_indices, anchors, offsets, suffix_counts, is_periodic = map(
                np.concatenate, zip(*runs)
            )
            key_columns = {
                name: batch[name].take(row_indices)
                for name in ("doc_id", "version", "start")
            }
            range_columns = {
                "offset": offsets.astype(np.int32),
                "suffixes": suffix_counts.astype(np.int32),
            }
            yield pa.record_batch(
                {
                    **key_columns,
                    "anchor": anchors.view(np.int64),
                    **range_columns,
                    "periodic": is_periodic,
                }
            )


def _compute_anchor_runs(
    content: np.ndarray, length: int, width: int, seed: int
) -> tuple[np.ndarray, ...]:
    words = sliding_uint64_view(content).astype(np.uint64) + np.uint64(seed)
    hashes = _widen_windows(words, 8, width, combine_hashes)
    anchors = _widen_windows(hashes, 1, length - width + 1, np.minimum)
    offsets = changes(anchors)
    anchor_recurs = hashes[length - width :] == anchors
    anchor_recurs[offsets] = False
    return (
        anchors[offsets],
        offsets,
        np.diff(offsets, append=len(anchors)),
        np.logical_or.reduceat(anchor_recurs, offsets),
    )


def _widen_windows(
    values: np.ndarray, window_size: int, target_size: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from ``window_size`` to ``target_size`` positions by repeated doubling."""
    while window_size < target_size:
        step = min(window_size, target_size - window_size)
        values = combine(values[:-step], values[step:])
        window_size = window_size + step
    return values


def sort_buckets(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Find repeats in snippets sorted by ``anchor`` and ``part``, buffering only a few buckets at a time.

    Runs of suffixes whose ``length``-byte prefix occurs earlier are yielded with null ``content``. The remaining
    runs of ``split`` buckets are yielded with their ``content``, since another part may hold an earlier occurrence.
    """
    for block in _iter_complete_buckets(batches):
        yield from _find_block_repeats(block, length)


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        bucket_starts = changes(table["anchor"].to_numpy(), table["part"].to_numpy())
        block_starts = bucket_starts[
            changes(
                np.cumsum(pc.binary_length(table["content"]).to_numpy())[bucket_starts]
                // _BLOCK_BYTES
            )
        ]
        for start, end in zip(block_starts, block_starts[1:]):
            yield table.slice(start, end - start)
        buffered = table.slice(block_starts[-1]).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_block_repeats(block: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    sort_keys = [(name, "ascending") for name in ("doc_id", "version", "start")]
    (snippets,) = block.sort_by(sort_keys).combine_chunks().to_batches()
    doc_ids = snippets["doc_id"]
    document_keys = (
        doc_ids.is_null().to_numpy(False),
        doc_ids.fill_null(0).to_numpy(),
        snippets["version"].to_numpy(),
    )
    document_ranks = np.searchsorted(
        changes(*document_keys), np.arange(len(snippets)), side="right"
    )
    corpus_positions = document_ranks << 32 | snippets["start"].to_numpy()
    suffix_counts = (
        pc.binary_length(snippets["content"]).to_numpy().astype(np.int64) - length + 1
    )

    # Deduplicate identical snippets: only the earliest enters the suffix array, as it precedes the others at every offset.
    encoded = snippets["content"].dictionary_encode()
    _, first_rows = np.unique(encoded.indices.to_numpy(), return_index=True)
    duplicate_rows = np.flatnonzero(
        corpus_positions > corpus_positions[first_rows][encoded.indices.to_numpy()]
    )
    yield _build_repeat_batch(
        snippets, duplicate_rows, 0, suffix_counts[duplicate_rows]
    )

    row_indices = np.repeat(first_rows, suffix_counts[first_rows])
    offsets = concat_ranges(np.zeros_like(first_rows), suffix_counts[first_rows])
    snippet_sizes = suffix_counts[first_rows] + length - 1
    positions = concat_ranges(
        np.cumsum(snippet_sizes) - snippet_sizes, suffix_counts[first_rows]
    )
    is_repeat = _has_earlier_occurrence(
        b"".join(encoded.dictionary.to_pylist()),
        positions,
        corpus_positions[row_indices] + offsets,
        length,
    )

    run_starts = changes(row_indices, is_repeat)
    row_indices, offsets, run_lengths, is_repeat = (
        row_indices[run_starts],
        offsets[run_starts],
        np.diff(run_starts, append=len(row_indices)),
        is_repeat[run_starts],
    )
    yield _build_repeat_batch(
        snippets, row_indices[is_repeat], offsets[is_repeat], run_lengths[is_repeat]
    )
    is_unresolved = ~is_repeat & snippets["split"].to_numpy(False)[row_indices]
    row_indices = row_indices[is_unresolved]
    offsets = offsets[is_unresolved]
    run_lengths = run_lengths[is_unresolved]
    slices = zip(
        snippets["content"].take(row_indices).to_pylist(),
        offsets,
        offsets + run_lengths + length - 1,
    )
    yield _build_repeat_batch(
        snippets,
        row_indices,
        offsets,
        run_lengths,
        [content[start:end] for content, start, end in slices],
    )


def _has_earlier_occurrence(
    text: bytes, positions: np.ndarray, corpus_positions: np.ndarray, length: int
) -> np.ndarray:
    """Flag all but the earliest of the suffixes sharing a ``length``-byte prefix, which are adjacent in the suffix array."""
    sample = DifferenceCoverSample(text)
    order = sample.order(positions)
    suffix_array = positions[order]
    is_group_start = np.append(
        True, ~sample.share_prefix(suffix_array[:-1], suffix_array[1:], length)
    )
    earliest_positions = np.minimum.reduceat(
        corpus_positions[order], np.flatnonzero(is_group_start)
    )
    is_repeat = np.empty(len(positions), dtype=bool)
    is_repeat[order] = (
        corpus_positions[order] > earliest_positions[np.cumsum(is_group_start) - 1]
    )
    return is_repeat


def _build_repeat_batch(
    snippets: pa.RecordBatch,
    row_indices: np.ndarray,
    offsets,
    suffix_counts: np.ndarray,
    content=None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": snippets["doc_id"].take(row_indices),
            "version": snippets["version"].take(row_indices),
            "start": snippets["start"].to_numpy()[row_indices] + offsets,
            "suffixes": suffix_counts,
            "content": (
                pa.nulls(len(row_indices), pa.binary())
                if content is None
                else pa.array(content, pa.binary())
            ),
        }
    )
