"""Tests that tree-reduction BPE encoding matches tiktoken regardless of where a text is split."""

from __future__ import annotations

import base64
import hashlib
import random
import sys
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from perpupil.llm import queries
from perpupil.llm.byte_bpe import ByteBpe, EncodedText, decode_tokens, encode_texts
from perpupil.llm.corpus import get_tokenizer_path
from perpupil.llm.split_pattern import SPLIT_PATTERN
from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_documents,
    get_physical_plan,
    random_text,
)
from tests.support import make_df, collect_dicts, collect_tuples

# Fragments chosen so that contractions, whitespace runs and long tokens span chunk boundaries.
FRAGMENTS = [
    *"'srelvd \n\t\u00a0\x1c01.-é日🙂",
    "'re",
    "'ll",
    "  ",
    "the",
    "tion",
    "----",
    "aaaa",
    "<|endoftext|>",
]
text_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = Path(get_tokenizer_path(queries.BYTE_VOCABULARY)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def deepest_tree(ranks) -> ByteBpe:
    return ByteBpe(ranks, leaf_chars=1, leaf_bytes=1)


def flatten_token_ids(encoded: EncodedText) -> list[int]:
    return [token for piece in encoded.tokens for token in piece]


@settings(max_examples=400, deadline=None, database=None)
@given(text_strategy, text_strategy, text_strategy)
def test_join_is_associative_and_matches_full_text_encoding(
    deepest_tree, library, first, second, third
):
    join, (a, b, c) = deepest_tree.join, map(
        deepest_tree.encode, (first, second, third)
    )
    expected = library.encode_ordinary(first + second + third)
    assert join(join(a, b), c) == join(a, join(b, c))
    assert flatten_token_ids(join(join(a, b), c)) == expected
    assert (
        deepest_tree.decode(np.array(expected, dtype=int))
        == (first + second + third).encode()
    )


@pytest.mark.parametrize("seed", range(20))
def test_window_expansion_handles_arbitrary_rank_order(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(40)}
    )
    rng.shuffle(merged_tokens)
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    tokenizer = ByteBpe(ranks, leaf_chars=3, leaf_bytes=2)
    for text in ("".join(rng.choices("ab", k=size)) for size in range(70)):
        assert flatten_token_ids(tokenizer.encode(text)) == reference.encode_ordinary(
            text
        )


def test_character_classes_match_tiktoken():
    # Any byte merges with a following "a", "1" or "!" in the same piece, so the ids reveal piece boundaries.
    single_bytes = [bytes([byte]) for byte in range(256)]
    tokens = single_bytes + [
        byte + suffix for byte in single_bytes for suffix in (b"a", b"1", b"!")
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    characters = map(
        chr,
        [*range(0xD800), *range(0xE000, 0x34000), *range(0x34000, sys.maxunicode, 997)],
    )
    text = "".join(f"{character}a{character}1{character}!" for character in characters)
    assert np.array_equal(
        flatten_token_ids(ByteBpe(ranks).encode(text)), reference.encode_ordinary(text)
    )


def test_edge_case_and_long_texts_round_trip(spark, ranks, library):
    long_texts = [
        random_text(1, 30_000),
        random_text(2, 2_000).replace(" ", ""),
        "a" * 9_001,
        " " * 5_000 + "x",
        "日本語" * 900,
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice\0"),
        (3, "twice\0"),
        *enumerate(long_texts, 10),
    ]
    tokenizer = ByteBpe(ranks)
    result = collect_dicts(
        decode_tokens(encode_texts(make_documents(spark, rows), tokenizer), tokenizer)
    )
    assert len(result) == len(rows)
    assert_extra_columns_unchanged(result)
    for row in result:
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
    assert decode_tokens(
        encode_texts(make_documents(spark, []), tokenizer), tokenizer
    ).isEmpty()


def test_unknown_token_ids_decode_to_null(spark, ranks):
    rows = [(1, None), (2, [None]), (3, [-1]), (4, [len(ranks)]), (5, [ranks[b"a"]])]
    decoded_df = decode_tokens(
        make_df(spark, "id int, token_ids array<int>", rows), ByteBpe(ranks)
    )
    assert collect_tuples(decoded_df, "id", "decoded") == [
        (1, b""),
        (2, None),
        (3, None),
        (4, None),
        (5, b"a"),
    ]


def test_digest_query_encodes_once_without_shuffle(
    spark, sample, sample_texts, library
):
    def compute_digests(text: str) -> tuple:
        ids = library.encode_ordinary(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )

    result = queries.byte_bpe_digests(spark, sample)
    assert collect_tuples(result) == sorted(
        (doc_id, *compute_digests(text)) for doc_id, text in sample_texts.items()
    )
    assert get_physical_plan(result).count(
        "[encode("
    ) == 1 and "(encode(" not in get_physical_plan(result)
    assert "Exchange" not in get_physical_plan(result)
