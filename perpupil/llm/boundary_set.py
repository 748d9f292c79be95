"""A Roaring-style compressed set of offsets that selects the kth smallest without decompressing the set.

Offsets are split into chunks of 65,536, and each chunk is stored in the smallest of three containers: a
sorted array, a bitmap or a list of runs (Lemire, Ssi-Yan-Kai and Kaser, "Consistently faster and smaller
compressed bitmaps with Roaring", 2016).
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable

import numpy as np

CHUNK_SIZE = 2**16


class ArrayContainer:
    """A sparse chunk, stored as a sorted array."""

    def __init__(self, members: np.ndarray) -> None:
        self._values = np.flatnonzero(members).astype(np.uint16)

    def select(self, rank: int) -> int:
        """Return the member with the given zero-based rank."""
        return int(self._values[rank])


class BitmapContainer:
    """A dense chunk with scattered members, stored as a bitmap of 64-bit words."""

    def __init__(self, members: np.ndarray) -> None:
        self._words = np.packbits(
            np.pad(members, (0, CHUNK_SIZE - len(members))), bitorder="little"
        ).view("<u8")

    def select(self, rank: int) -> int:
        """Return the member with the given zero-based rank: find its word by popcount, then clear the lower set bits."""
        cumulative_counts = np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        word_index = int(np.searchsorted(cumulative_counts, rank, side="right"))
        word = int(self._words[word_index])
        for _ in range(rank - int(cumulative_counts[word_index]) + word.bit_count()):
            word &= word - 1
        return 64 * word_index + (word & -word).bit_length() - 1


class RunContainer:
    """A chunk with few contiguous runs, stored as the value and rank of each run's first member."""

    def __init__(self, members: np.ndarray) -> None:
        starts, ends = (
            np.flatnonzero(np.diff(members, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        self._starts = starts.astype(np.uint16)
        self._before = (np.cumsum(ends - starts) - (ends - starts)).astype(np.uint16)

    def select(self, rank: int) -> int:
        """Return the member with the given zero-based rank."""
        run_index = np.searchsorted(self._before, rank, side="right") - 1
        return int(self._starts[run_index]) + rank - int(self._before[run_index])


Container = ArrayContainer | BitmapContainer | RunContainer


class BoundarySet:
    """A set of offsets built from one boolean mask per chunk, so at most one chunk is uncompressed at a time."""

    def __init__(self, masks: Iterable[np.ndarray]) -> None:
        self.containers: list[Container] = []
        self._chunks: list[int] = []
        # Cumulative cardinalities: the number of members before each container, followed by the total.
        self._before = [0]
        for chunk_index, members in enumerate(masks):
            if cardinality := int(np.count_nonzero(members)):
                self.containers.append(_build_smallest_container(members, cardinality))
                self._chunks.append(chunk_index)
                self._before.append(self._before[-1] + cardinality)

    def __len__(self) -> int:
        return self._before[-1]

    def select(self, rank: int) -> int:
        """Return the offset with the given zero-based rank: binary search for its container, then select within it."""
        if not 0 <= rank < len(self):
            raise IndexError(f"There is no rank {rank} among {len(self)} offsets.")
        index = bisect_right(self._before, rank) - 1
        return CHUNK_SIZE * self._chunks[index] + self.containers[index].select(
            rank - self._before[index]
        )


def _build_smallest_container(members: np.ndarray, cardinality: int) -> Container:
    num_runs = np.count_nonzero(members[1:] > members[:-1]) + members[0]
    size_in_bytes = {
        ArrayContainer: 2 * cardinality,
        BitmapContainer: CHUNK_SIZE // 8,
        RunContainer: 2 + 4 * num_runs,
    }
    return min(size_in_bytes, key=size_in_bytes.get)(members)
