"""A caching wrapper for byte-level ``tokenizers`` tokenizers that encodes each distinct word only once."""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import batched, chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from perpupil.llm.pieces import ID_TYPE, TextTokenizer

_WORDS_PER_CALL = 1024
_CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.binary()})


def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table of byte pairs where splitting the text never changes its token ids, in any context.

    The byte-level pattern always ends a piece before whitespace that follows a visible character, and
    before punctuation that follows a letter. The table is indexed by the pair as a little-endian 16-bit integer.
    """
    letters, spaces = string.ascii_letters, " \n"
    visible = letters + string.digits + string.punctuation
    table = np.zeros((256, 256), bool)
    for left_chars, right_chars in ((visible, spaces), (letters, ".,")):
        table[np.ix_(list(left_chars.encode()), list(right_chars.encode()))] = True
    return table.T.ravel()


_SAFE_SPLIT_TABLE = _build_safe_split_table()
# Matches words that the pre-tokenizer does not split, which can be passed directly to the tokenizer's model.
_SINGLE_PIECE_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# The model maps visible Latin-1 bytes to themselves and all other bytes to consecutive code points from U+0100.
_BYTE_TO_CODE_POINT = dict(
    zip(sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet()))), count(256))
)


class ByteLevelTokenizer(TextTokenizer):
    """Produces the same ids as the library does for the full text, using a word cache of up to ``memory`` bytes."""

    def __init__(self, path: str, memory: int = 128 * 2**20):
        super().__init__(path)
        self._known = _CACHE_SCHEMA.empty_table()
        self._memory = memory
        # A byte-level token string has one character per byte.
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])
        added_tokens = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        sample = pa.array(
            [f"One  TWO,\n\n\tété.\nIt's 42 !\n\n{added_tokens}\n\nend.py "]
        )
        if self.encode(sample) != super().encode(sample):
            raise ValueError(
                "This tokenizer does not split text by the byte-level pattern; use TextTokenizer."
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text. Words are zero-copy views, deduplicated by Arrow dictionary encoding."""
        texts = pa.concat_arrays([texts.cast(pa.large_string())])
        _, offsets, content = texts.buffers()
        text_offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        is_boundary = np.zeros(text_offsets[-1] + 1, bool)
        if text_offsets[-1] > 1:
            is_boundary[1:-1] = _SAFE_SPLIT_TABLE[
                np.ndarray(text_offsets[-1] - 1, "<u2", content, strides=(1,))
            ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), content
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), ids),
            b"",
        ).to_pylist()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up ids in the cache (an Arrow table, a quarter the size of a dict). When full, it keeps only ``words``."""
        word_indices = pc.index_in(self._known["word"], value_set=words)
        cached_entries = self._known.filter(word_indices.is_valid())
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        is_single_piece = pc.match_substring_regex(
            words.take(miss_indices), _SINGLE_PIECE_PATTERN
        ).to_numpy(zero_copy_only=False)
        piece_indices = miss_indices[is_single_piece]
        other_indices = miss_indices[~is_single_piece]
        new_entries = pa.concat_tables(
            [
                self._learn(words.take(piece_indices), self._encode_pieces),
                self._learn(words.take(other_indices), self._encode_words),
            ]
        )
        batch_entries = pa.concat_tables([cached_entries, new_entries]).combine_chunks()
        self._known = (
            batch_entries
            if self._known.nbytes > self._memory
            else pa.concat_tables([self._known, new_entries])
        )
        return (
            batch_entries["ids"]
            .take(
                np.argsort(np.concatenate([hit_indices, piece_indices, other_indices]))
            )
            .combine_chunks()
        )

    def _learn(
        self, words: pa.Array, encode: Callable[[tuple[str, ...]], list[int]]
    ) -> pa.Table:
        """Build cache entries by encoding words in batches and splitting the ids per word by token byte length."""
        ids = np.fromiter(
            chain.from_iterable(
                map(encode, batched(words.to_pylist(), _WORDS_PER_CALL))
            ),
            ID_TYPE,
        )
        word_ends = np.cumsum(np.append(0, pc.binary_length(words).to_numpy()))
        offsets = (
            np.searchsorted(np.cumsum(self._token_bytes[ids]), word_ends, side="right")
            * ID_TYPE.itemsize
        )
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]
        return pa.table(
            [words, pa.Array.from_buffers(pa.binary(), len(words), buffers)],
            schema=_CACHE_SCHEMA,
        )

    def _encode_pieces(self, pieces: tuple[str, ...]) -> list[int]:
        byte_level_pieces = (
            "\n".join(pieces)
            .encode()
            .decode("latin-1")
            .translate(_BYTE_TO_CODE_POINT)
            .split("\n".translate(_BYTE_TO_CODE_POINT))
        )
        return [
            token.id
            for tokens in map(self._tokenizer.model.tokenize, byte_level_pieces)
            for token in tokens
        ]

    def _encode_words(self, words: tuple[str, ...]) -> list[int]:
        return self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        ).ids
