"""Tests that sum-of-squares packing assigns every token to exactly one sequence."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from perpupil.llm import queries
from perpupil.llm.corpus import get_tokenizer_path
from perpupil.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_pieces
from perpupil.llm.pieces import (
    ID_TYPE,
    TextTokenizer,
    WordTokenizer,
    tokenize_into_pieces,
)
from tests.llm.support import make_documents, random_text
from tests.support import collect_dicts, collect_tuples

EDGE_CASE_TEXTS = ["", " \n", "It's 2024:\u00a0ΟΔΟΣ e\u0301 \u0301 J\u030c\x1cİ 日本🙂"]
EDGE_CASE_TEXTS += ["a<|endoftext|>b", "\u2003", "x" * 3000]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_VOCABULARY))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        queries.END_OF_DOCUMENT,
    ]


def assert_gapless(pieces: list[dict], window: int) -> Counter:
    """Assert that pieces are contiguous and fit the window, and return the token count per sequence."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == token_counts[piece["sequence_id"]]
        token_counts[piece["sequence_id"]] += piece["length"]
    assert max(token_counts.values()) <= window
    return token_counts


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(levels: list[int]) -> int:
        return sum(
            count**2 for level, count in Counter(levels).items() if 0 < level < 20
        )

    rng, packer, levels = random.Random(1), SumOfSquaresPacker(20), [0]
    for length in (rng.choice([3, 5, 7, 11, 12, 13, 20]) for _ in range(300)):
        candidate_bins = [i for i, level in enumerate(levels) if level + length <= 20]
        min_cost = min(
            sum_of_squares([*levels[:i], levels[i] + length, *levels[i + 1 :]])
            for i in candidate_bins
        )
        bin_index, offset = packer.place(length)
        assert offset == levels[bin_index]
        levels[bin_index] += length
        assert sum_of_squares(levels) == min_cost
        levels += [0] * bool(levels[-1])


def test_packing_is_near_optimal_on_adversarial_input_for_best_fit():
    rng = random.Random(2)
    packer = SumOfSquaresPacker(9)
    lengths = [rng.choice([2, 3]) for _ in range(5000)]
    assert max(packer.place(length)[0] for length in lengths) < sum(lengths) / 9 + 5
    with pytest.raises(ValueError, match="1 to 9 tokens"):
        packer.place(10)


@pytest.fixture(scope="module")
def forgetful_tokenizer() -> WordTokenizer:
    return WordTokenizer(get_tokenizer_path(queries.WORD_VOCABULARY), memory=2000)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*EDGE_CASE_TEXTS, random_text(1, 300)]) | st.text()
        ).map("".join),
        min_size=1,
    )
)
def test_cached_word_tokenizer_matches_reference_tokenizer(
    forgetful_tokenizer, ids_of, texts
):
    actual = [
        np.frombuffer(ids, ID_TYPE).tolist()
        for ids in forgetful_tokenizer.encode(pa.array(texts))
    ]
    assert actual == [ids_of(text)[:-1] for text in texts]


def test_vocabulary_that_encodes_whitespace_requires_text_tokenizer():
    path = get_tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(path)
    (ids,) = TextTokenizer(path).encode(pa.array(["two  words"]))
    assert (
        np.frombuffer(ids, ID_TYPE).tolist()
        == Tokenizer.from_file(path).encode("two  words").ids
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, ids_of):
    rows = [
        (None, "no id"),
        (1, None),
        (2, "twice"),
        (2, "twice"),
        (3, random_text(3, 5000)),
        *enumerate(EDGE_CASE_TEXTS, 4),
    ]
    rows += [(100 + n, random_text(n, n % 17)) for n in range(150)]
    tokenizer = WordTokenizer(get_tokenizer_path(queries.WORD_VOCABULARY))
    pieces = tokenize_into_pieces(
        make_documents(spark, rows), tokenizer, queries.END_OF_DOCUMENT, 64
    )
    packed = pack_pieces(
        pieces.withColumns({"_stream": lit("extra"), "offset": lit("old")}),
        64,
        streams=3,
    )
    packed_rows = collect_dicts(packed)
    token_counts = assert_gapless(packed_rows, 64)
    assert {piece["_stream"] for piece in packed_rows} == {"extra"}

    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed, 64, pad_id=49407))
    }
    sequences = {
        sequence_id: np.frombuffer(ids, ID_TYPE).tolist()
        for sequence_id, ids in sequences.items()
    }
    assert all(
        ids[token_counts[sequence_id] :] == [49407] * (64 - token_counts[sequence_id])
        for sequence_id, ids in sequences.items()
    )
    unpacked_tokens = Counter(
        (
            piece["doc_id"],
            piece["start"] + i,
            sequences[piece["sequence_id"]][piece["offset"] + i],
        )
        for piece in packed_rows
        for i in range(piece["length"])
    )
    assert unpacked_tokens == Counter(
        (doc_id, *token) for doc_id, text in rows for token in enumerate(ids_of(text))
    )

    layout_columns = ("doc_id", "start", "length", "sequence_id", "offset")
    assert collect_tuples(
        pack_pieces(pieces.repartition(5), 64, streams=3), *layout_columns
    ) == collect_tuples(packed, *layout_columns)
    assert pack_pieces(
        tokenize_into_pieces(make_documents(spark, []), tokenizer, 2, 64), 64, streams=1
    ).isEmpty()


def test_each_stream_gets_its_own_partition(spark):
    pieces = spark.range(3000).selectExpr(
        "id AS doc_id", "0L AS start", "id % 60 + 1 AS length"
    )
    packed = pack_pieces(pieces, 64, streams=11)
    assignments = packed.selectExpr(
        "spark_partition_id() AS task", "sequence_id % 11 AS stream"
    )
    assert collect_tuples(assignments.distinct()) == [
        (stream, stream) for stream in range(11)
    ]


def test_sample_is_packed_with_little_padding(spark, sample, sample_texts, ids_of):
    pieces = collect_dicts(queries.sequence_packing(spark, sample))
    token_counts = assert_gapless(pieces, 4096)
    token_ids_by_doc = {
        doc_id: np.array(ids_of(text), ID_TYPE) for doc_id, text in sample_texts.items()
    }
    assert (
        token_counts.total()
        == sum(map(len, token_ids_by_doc.values()))
        > 0.9 * 4096 * len(token_counts)
    )
    for piece in pieces:
        token_ids = token_ids_by_doc[piece["doc_id"]]
        assert piece["doc_tokens"] == len(token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
