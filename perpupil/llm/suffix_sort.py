"""Sort any subset of a text's suffixes using a difference cover.

For any two positions, some shift below ``PERIOD`` moves both into the cover sample. Once the sampled
suffixes are ranked, two suffixes with the same ``PERIOD``-byte prefix can be ordered by comparing one
pair of ranks, however long their common prefix is, and no other suffix needs a rank or any memory
(Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting", 2007).

An item's rank is the number of strictly smaller items, so ties can be refined in place.
"""

from __future__ import annotations

import numpy as np

from perpupil.llm.arrays import sliding_uint64_view

# A perfect difference set: each nonzero residue is the difference of exactly one pair of its elements.
PERIOD = 13
DIFFERENCE_COVER = (0, 1, 3, 9)

_COVER_INDEX_BY_RESIDUE = np.array(
    [
        DIFFERENCE_COVER.index(residue) if residue in DIFFERENCE_COVER else -1
        for residue in range(PERIOD)
    ]
)


class DifferenceCoverSample:
    """Ranks of the suffixes whose position modulo ``PERIOD`` is in the cover. The text must be under 2 GB."""

    def __init__(self, text: bytes):
        n_periods = len(text) // PERIOD + 2
        self._words = sliding_uint64_view(
            np.frombuffer(text + bytes(4 * PERIOD), np.uint8)
        )
        positions = (np.arange(n_periods)[:, None] * PERIOD + DIFFERENCE_COVER).ravel()
        text_positions = positions[positions < len(text)]
        # Samples past the end of the text rank lowest, furthest first, so a suffix sorts before its extensions.
        padding_ranks = np.arange(len(positions) - len(text_positions))[::-1]
        self._ranks = np.concatenate(
            [self._head_ranks(text_positions) + len(padding_ranks), padding_ranks]
        )
        tied = _find_tied_items(self._ranks, np.arange(len(text_positions)))
        step = len(DIFFERENCE_COVER)
        while len(tied):
            self._ranks[tied] += _rank_within_ties(
                self._ranks[tied], self._ranks[tied + step]
            )
            tied = _find_tied_items(self._ranks, tied)
            step = step * 2

    def order(self, positions: np.ndarray) -> np.ndarray:
        """Return the indices that sort the given distinct positions by suffix.

        Each shift maps four residues into the sample and ranks their suffixes against each other. Two
        different residues are compared under exactly one shift, and a residue with itself under four, so
        summing over all shifts and subtracting three of those four counts every smaller suffix once.
        """
        ranks = self._head_ranks(positions)
        tied = _find_tied_items(ranks, np.arange(len(positions)))
        prefix_ranks, (periods, residues) = ranks[tied], np.divmod(
            positions[tied], PERIOD
        )
        indices_by_residue = [
            np.flatnonzero(residues == residue) for residue in range(PERIOD)
        ]

        def rank_at_shift(shift: int, indices: np.ndarray) -> np.ndarray:
            carry, residue = np.divmod(residues[indices] + shift, PERIOD)
            sample_indices = (periods[indices] + carry) * len(
                DIFFERENCE_COVER
            ) + _COVER_INDEX_BY_RESIDUE[residue]
            return _rank_within_ties(prefix_ranks[indices], self._ranks[sample_indices])

        for shift in range(PERIOD):
            residue_groups = [
                indices_by_residue[(cover_residue - shift) % PERIOD]
                for cover_residue in DIFFERENCE_COVER
            ]
            comparable_indices = np.concatenate(residue_groups)
            ranks[tied[comparable_indices]] += rank_at_shift(shift, comparable_indices)
            ranks[tied[residue_groups[0]]] -= (
                len(DIFFERENCE_COVER) - 1
            ) * rank_at_shift(shift, residue_groups[0])
        order = np.empty_like(ranks)
        order[ranks] = np.arange(len(ranks))
        return order

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return whether each pair of suffixes has the same ``length``-byte prefix, which must be in bounds and at least 8 bytes."""
        matching = np.arange(len(left))
        for offset in (length - 8, *range(0, length - 8, 8)):
            matching = matching[
                self._words[left[matching] + offset]
                == self._words[right[matching] + offset]
            ]
        return np.bincount(matching, minlength=len(left)) > 0

    def _head_ranks(self, positions: np.ndarray) -> np.ndarray:
        """Rank suffixes by their first ``PERIOD`` bytes, read as two overlapping 64-bit words."""
        ranks = _ranks(self._words[positions].astype(np.uint64))
        tied = _find_tied_items(ranks, np.arange(len(positions)))
        second_word_ranks = _ranks(
            self._words[positions[tied] + PERIOD - 8].astype(np.uint64)
        )
        ranks[tied] += _rank_within_ties(ranks[tied], second_word_ranks)
        return ranks


def _first_occurrence_indices(sorted_values: np.ndarray) -> np.ndarray:
    """For each item of a sorted array, return the index of the first occurrence of its value."""
    indices = np.arange(len(sorted_values))
    indices[1:] *= sorted_values[1:] != sorted_values[:-1]
    return np.maximum.accumulate(indices)


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty_like(order)
    ranks[order] = _first_occurrence_indices(keys[order])
    return ranks


def _rank_within_ties(ranks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each item, count the items with the same rank and a smaller key."""
    composite_keys = ranks << 32 | keys
    order = np.argsort(composite_keys)
    sorted_keys = composite_keys[order]
    n_smaller = np.empty_like(order)
    n_smaller[order] = _first_occurrence_indices(
        sorted_keys
    ) - _first_occurrence_indices(sorted_keys >> 32)
    return n_smaller


def _find_tied_items(ranks: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the subset of ``indices`` that share their rank with another of them."""
    selected_ranks = ranks[indices]
    return indices[np.bincount(selected_ranks)[selected_ranks] > 1]
