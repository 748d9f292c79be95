"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes this is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[changes(sorted_values)]


def top_k_per_group(groups: np.ndarray, k: int, *sort_keys: np.ndarray) -> np.ndarray:
    """Return the indices of the first ``k`` rows in each group, ordered by ``sort_keys``."""
    sorted_indices = np.lexsort((*reversed(sort_keys), groups))
    rank_in_group = np.arange(len(sorted_indices)) - np.searchsorted(
        groups[sorted_indices], groups[sorted_indices]
    )
    return sorted_indices[rank_in_group < k]


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit words."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_uint64_view(content: np.ndarray) -> np.ndarray:
    """View bytes as overlapping 64-bit words. Big-endian order preserves lexicographic byte comparison."""
    return np.ndarray(len(content) - 7, dtype=">u8", buffer=content, strides=(1,))


def to_list_array(values: np.ndarray | pa.Array, lengths) -> pa.ListArray:
    """Build a list column from flat values and per-row lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and per-row lengths of a list column. Null lists are treated as empty."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), lengths


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return flatten_list_array(column)[0].reshape(len(column), -1)
