"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from perpupil.llm.columns import text_or_empty

# Token ids are serialized as little-endian uint32, the format that trainers memory-map.
ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_WORDS_PER_CALL = 256
_BYTES_PER_ENTRY = 120


class TextTokenizer:
    """Wrapper for any ``tokenizers`` tokenizer. It adds no special tokens, and executors do not need its file."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


class WordTokenizer(TextTokenizer):
    """Caching wrapper for tokenizers that ignore whitespace and case, and split punctuation from letters.

    A word's token ids are then independent of context, so they are cached, up to ``memory`` bytes.
    """

    def __init__(self, path: str, memory: int = 128 * 2**20):
        super().__init__(path)
        self._known: dict[str, bytes] = {}
        self._memory, self._used = memory, 0
        probe = pa.array([" One TWO,\n\tunquestionably. It's 42 "])
        if self.encode(probe) != super().encode(probe):
            raise ValueError(
                "This tokenizer encodes white space or case; use TextTokenizer."
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text.

        Arrow splits the texts and concatenates the ids, so Python processes each distinct word only once.
        """
        if self._used > self._memory:
            self._known, self._used = {}, 0
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids_by_text = pa.ListArray.from_arrays(
            word_lists.offsets, self._ids_of(words.dictionary).take(words.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word.

        Most words are ASCII letters with optional trailing punctuation. Their stems need only the tokenizer's model.
        """
        stems = pc.ascii_rtrim(words, ".,")
        is_alpha = pc.ascii_is_alpha(stems)
        remainders = pc.if_else(
            is_alpha, pc.ascii_ltrim(words, string.ascii_letters), words
        )
        stem_ids = self._remembered(
            pc.if_else(is_alpha, pc.ascii_lower(stems), ""), self._encode_stems
        )
        return pc.binary_join_element_wise(
            stem_ids, self._remembered(remainders, self._encode_words), b""
        )

    def _remembered(
        self, words: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        ids = np.array(list(map(self._known.get, distinct_words)), dtype=object)
        cache_misses = np.flatnonzero(np.equal(ids, None))
        for chunk in np.split(
            cache_misses, range(_WORDS_PER_CALL, len(cache_misses), _WORDS_PER_CALL)
        ):
            new_words = distinct_words[chunk].tolist()
            new_ids = encode(new_words)
            ids[chunk] = np.array(new_ids, dtype=object)
            self._known.update(zip(new_words, new_ids))
            self._used += sum(map(len, new_words + new_ids)) + _BYTES_PER_ENTRY * len(
                chunk
            )
        return pa.array(ids, pa.binary()).take(words.indices)

    def _encode_stems(self, stems: list[str]) -> list[bytes]:
        per_stem = list(map(self._tokenizer.model.tokenize, stems))
        return _split_packed_ids(
            [token.id for tokens in per_stem for token in tokens],
            np.cumsum([0, *map(len, per_stem)]),
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        return _split_packed_ids(
            encoding.ids,
            np.searchsorted([start for start, _ in encoding.offsets], word_starts),
        )


def _split_packed_ids(ids: list[int], bounds: np.ndarray) -> list[bytes]:
    packed = np.array(ids, ID_TYPE).tobytes()
    return [
        packed[start:end]
        for start, end in pairwise((bounds * ID_TYPE.itemsize).tolist())
    ]


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: TextTokenizer, end_id: int, window_size: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the result only if it exceeds ``window_size``.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` (see ``ID_TYPE``). A null or empty text yields one piece containing only ``end_id``. Rows are
    processed independently, even if their ids are null or duplicated. Other columns are not read.
    A very long text and its token ids must fit in one Python worker. Empty input produces empty output.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end_bytes = np.array([end_id], ID_TYPE).tobytes()
    id_width = ID_TYPE.itemsize

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for doc_id, text_ids in zip(
                batch["doc_id"].to_pylist(), tokenizer_bc.value.encode(batch["text"])
            ):
                ids = text_ids + end_bytes
                n_tokens = len(ids) // id_width
                for start in range(0, n_tokens, window_size):
                    piece = ids[start * id_width : (start + window_size) * id_width]
                    pieces.append(
                        (doc_id, start, len(piece) // id_width, n_tokens, piece)
                    )
            yield pa.record_batch(
                [list(column) for column in zip(*pieces)], schema=_PIECE_SCHEMA
            )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty())
    ).toDF("doc_id", "text")
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
