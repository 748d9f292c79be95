"""Byte-level BPE as a tree reduction.

Encoded texts form a monoid: the empty text is the identity, and ``ByteBpe.join`` computes the encoding of
``a + b`` from those of ``a`` and ``b`` by re-encoding only a window around the boundary. A text is split
recursively at its midpoint, regardless of token boundaries, and the leaf encodings are joined up the tree.

Two properties determine when the window is wide enough:

* The split pattern has no lookbehind, and appending text changes at most the last two pieces. So once
  a window ends in the same two pieces as before, all later pieces are unchanged.
* A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of its own
  bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So once a window begins and ends
  with the same tokens as before, all tokens outside it are unchanged.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import chain, repeat
from operator import add
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from perpupil.llm.arrays import flatten_list_array, to_list_array
from perpupil.llm.columns import text_or_empty
from perpupil.llm.split_pattern import Splitter

Tokens = tuple[int, ...]

_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


class EncodedText(NamedTuple):
    """The pre-tokenized pieces of a text and the token ids of each piece."""

    pieces: list[str]
    tokens: list[Tokens]


class _PieceCache(dict):
    """A cache of token ids for short pieces, cleared when it reaches capacity."""

    def __init__(
        self,
        encode: Callable[[str], Tokens],
        capacity: int = 400_000,
        max_piece_length: int = 40,
    ):
        self._encode = encode
        self._capacity = capacity
        self._longest = max_piece_length

    def __missing__(self, piece: str) -> Tokens:
        tokens = self._encode(piece)
        if len(self) >= self._capacity:
            self.clear()
        if len(piece) <= self._longest:
            self[piece] = tokens
        return tokens


class ByteBpe:
    """A byte-level BPE tokenizer whose token ids are merge ranks. The leaf sizes only affect performance."""

    def __init__(
        self, ranks: dict[bytes, int], leaf_chars: int = 1024, leaf_bytes: int = 32
    ):
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            byte not in ranks for byte in _SINGLE_BYTES
        ):
            raise ValueError(
                "Ranks must run from 0 without gaps and include every single byte."
            )
        self._ranks = ranks
        self._leaf_chars = leaf_chars
        self._leaf_bytes = leaf_bytes
        self._spellings = np.array(sorted(ranks, key=ranks.get), dtype=object)
        self._split = Splitter().split
        self._recent = _PieceCache(self._encode_piece)

    @classmethod
    def from_file(cls, path: str, **leaf_sizes: int) -> ByteBpe:
        """Load a vocabulary with one base64 token and its rank per line. Executors do not need the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            **leaf_sizes,
        )

    def encode(self, text: str) -> EncodedText:
        """Encode a text by recursively encoding both halves and joining the results."""
        if len(text) <= self._leaf_chars:
            pieces = self._split(text)
            return EncodedText(pieces, list(map(self._recent.__getitem__, pieces)))
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, left: EncodedText, right: EncodedText) -> EncodedText:
        """Combine two encodings into the encoding of the concatenated text."""
        if not left.pieces or not right.pieces:
            return left if left.pieces else right
        lookahead = 4
        while True:
            pieces = self._split("".join(left.pieces[-2:] + right.pieces[:lookahead]))
            if (
                lookahead >= len(right.pieces)
                or pieces[-2:] == right.pieces[lookahead - 2 : lookahead]
            ):
                break
            lookahead *= 2
        tokens_by_piece = dict(
            zip(
                left.pieces[-2:] + right.pieces[:lookahead],
                left.tokens[-2:] + right.tokens[:lookahead],
            )
        )
        if (boundary_piece := left.pieces[-1] + right.pieces[0]) in pieces:
            tokens_by_piece[boundary_piece] = self._whole_token(
                boundary_piece.encode()
            ) or self._join_tokens(left.tokens[-1], right.tokens[0])
        tokens = [tokens_by_piece.get(piece) or self._recent[piece] for piece in pieces]
        return EncodedText(
            left.pieces[:-2] + pieces + right.pieces[lookahead:],
            left.tokens[:-2] + tokens + right.tokens[lookahead:],
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes by recursively decoding both halves and concatenating the results."""
        if len(ids) > self._leaf_chars:
            return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])
        return b"".join(self._spellings[ids].tolist())

    def knows(self, ids: np.ndarray) -> bool:
        """Return whether all ids are in the vocabulary."""
        return bool(np.all((ids >= 0) & (ids < len(self._spellings))))

    def _whole_token(self, content: bytes) -> Tokens:
        return (self._ranks[content],) if content in self._ranks else ()

    def _encode_piece(self, piece: str) -> Tokens:
        content = piece.encode()
        return self._whole_token(content) or self._encode_bytes(content)

    def _encode_bytes(self, content: bytes) -> Tokens:
        if len(content) <= self._leaf_bytes:
            return self._merge_leaf(content)
        middle = len(content) // 2
        return self._join_tokens(
            self._encode_bytes(content[:middle]), self._encode_bytes(content[middle:])
        )

    def _join_tokens(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two parts of one piece, doubling each side of the window until its outermost token is unchanged."""
        left_width = right_width = 1
        while True:
            window = self._merge_window(
                b"".join(
                    self._spellings[token]
                    for token in left[-left_width:] + right[:right_width]
                )
            )
            left_stable = left_width >= len(left) or window[0] == left[-left_width]
            right_stable = (
                right_width >= len(right) or window[-1] == right[right_width - 1]
            )
            if left_stable and right_stable:
                return left[:-left_width] + window + right[right_width:]
            left_width, right_width = left_width * (2 - left_stable), right_width * (
                2 - right_stable
            )

    def _merge_leaf(self, content: bytes) -> Tokens:
        """Apply standard BPE: merge the lowest-ranked adjacent pair, leftmost first, until no pair can be merged."""
        get_rank = self._ranks.get
        no_rank = len(self._ranks)
        parts = [_SINGLE_BYTES[byte] for byte in content]
        pair_ranks = [
            *map(get_rank, map(add, parts, parts[1:]), repeat(no_rank)),
            no_rank,
        ]
        while (min_rank := min(pair_ranks)) < no_rank:
            i = pair_ranks.index(min_rank)
            merged = parts[i] = parts[i] + parts.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + merged, no_rank)
            if i + 1 < len(parts):
                pair_ranks[i] = get_rank(merged + parts[i + 1], no_rank)
        return tuple(map(get_rank, parts))

    def _merge_window(self, content: bytes) -> Tokens:
        """Apply BPE like ``_merge_leaf``, but with a heap instead of a linear scan, since a window can be any length."""
        get_rank, size = self._ranks.get, len(content)
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(content[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(content[prev_starts[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_starts[start], end))
            if (
                end < size
                and (rank := get_rank(content[start : ends[end]])) is not None
            ):
                heappush(heap, (rank, start, ends[end]))
        return tuple(
            [
                get_rank(content[start : ends[start]])
                for start in range(size)
                if ends[start]
            ]
        )


def encode_texts(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add ``token_ids``, the encoding of each row's full ``text`` without special tokens. Requires no shuffle.

    Null or empty text yields an empty array. Rows are encoded independently, so null or duplicate document ids
    are allowed. Each text and its token ids must fit in one Python worker. Empty input yields empty output.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encodings = (
            broadcast_tokenizer.value.encode(text.decode(errors="replace"))
            for text in texts.to_pylist()
        )
        ids = [
            np.fromiter(chain.from_iterable(encoding.tokens), np.int32)
            for encoding in encodings
        ]
        return to_list_array(np.concatenate(ids), [len(row) for row in ids])

    # Mark the UDF nondeterministic so that Spark does not inline it into every downstream use of the ids.
    return docs.withColumn(
        "token_ids", encode.asNondeterministic()(text_or_empty().cast("binary"))
    )


def decode_tokens(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add ``decoded``, the bytes for ``token_ids``. A slice of an encoded text may not be valid UTF-8.

    A null array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        bpe, (ids, lengths) = broadcast_tokenizer.value, flatten_list_array(id_lists)
        ids_by_row = np.split(ids, np.cumsum(lengths)[:-1])
        return pa.array(
            [
                bpe.decode(row.astype(np.intp)) if bpe.knows(row) else None
                for row in ids_by_row
            ],
            pa.binary(),
        )

    return df.withColumn("decoded", decode("token_ids"))
