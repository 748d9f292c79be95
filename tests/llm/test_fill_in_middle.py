"""Tests that fill-in-the-middle splits match a reference implementation and round-trip exactly."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from perpupil.llm import fill_in_middle as fim
from perpupil.llm import queries
from perpupil.llm.boundary_set import (
    CHUNK_SIZE,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from tests.llm.support import (
    assert_extra_columns_unchanged,
    run_sql_definition,
    make_documents,
    get_physical_plan,
    random_text,
)
from tests.support import collect_dicts, collect_tuples

PATTERNS = {
    fim.words: r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+",
    fim.lines: r"[^\n]*\n|[^\n]+",
    fim.characters: r"(?s).",
}


def reference_offsets(text: str, unit) -> list[int]:
    return [0, *accumulate(map(len, re.findall(PATTERNS[unit], text)))]


def reference_fim_transform(
    doc_id: int | None, text: str | None, unit, percent: int
) -> tuple:
    text = text or ""
    offsets = reference_offsets(text, unit)
    digest = sha256(f"42:{text if doc_id is None else doc_id}".encode()).hexdigest()
    first_hash, second_hash, sample_hash, order_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or sample_hash % 100 >= percent:
        return len(offsets) - 1, "plain", None, None, text
    start, end = sorted(
        offsets[split_hash % len(offsets)] for split_hash in (first_hash, second_hash)
    )
    prefix = f"<P>{text[:start]}"
    middle = f"<M>{text[start:end]}"
    suffix = f"<S>{text[end:]}"
    form, output = (
        ("spm", suffix + prefix + middle)
        if order_hash % 100 < 80
        else ("psm", prefix + suffix + middle)
    )
    return len(offsets) - 1, form, start, end - start, output


def test_boundary_set_uses_smallest_containers_and_selects_every_rank():
    rng = np.random.default_rng(1)
    positions = np.arange(CHUNK_SIZE)
    sparse = rng.random(CHUNK_SIZE) < 0.01
    dense = rng.random(CHUNK_SIZE) < 0.2
    masks = [
        sparse,
        positions < 0,
        dense,
        positions >= 0,
        positions % 1000 > 900,
        (positions == CHUNK_SIZE - 1),
        dense[:30_001],
    ]
    offsets = BoundarySet(masks)
    expected_offsets = np.flatnonzero(np.concatenate(masks)).tolist()
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        ArrayContainer,
        BitmapContainer,
    ]
    assert list(map(type, offsets.containers)) == expected_types
    assert [offsets.select(rank) for rank in range(len(offsets))] == expected_offsets
    for rank in (-1, len(expected_offsets)):
        with pytest.raises(IndexError):
            offsets.select(rank)


@given(
    st.text("ab😀 \n\t\x1c\xa0", max_size=12),
    st.sampled_from([0, CHUNK_SIZE - 6]),
    st.sampled_from(list(PATTERNS)),
)
def test_boundaries_match_reference_offsets_across_chunks(suffix, padding, unit):
    text = "x" * padding + suffix
    offsets = fim.find_boundaries(text, unit)
    expected = reference_offsets(text, unit)
    assert len(offsets) == len(expected)
    assert [offsets.select(rank) for rank in range(len(offsets))[-20:]] == expected[
        -20:
    ]


@pytest.mark.parametrize(
    ("unit", "percent"), [(fim.words, 50), *((unit, 100) for unit in PATTERNS)]
)
def test_edge_cases_match_reference_and_round_trip(spark, unit, percent):
    texts = [
        None,
        "",
        " \n ",
        "one",
        "é😀 \tß\n\nlast ",
        "has <S> in it",
        "<<P<S <M< >S> P>M>",
        random_text(1, 40),
    ]
    rows = [
        *enumerate(texts * 8),
        (-5, random_text(2, 60_000)),
        (7, texts[-1]),
        (None, "no id at all"),
        (None, None),
    ]
    docs = make_documents(spark, rows).selectExpr(
        "*", "0 AS form", "0 AS OUTPUT", "'own' AS _text", "'own' AS _cuts"
    )
    result = collect_dicts(
        fim.restore_texts(fim.apply_fill_in_middle(docs, unit, percent))
    )
    assert len(result) == len(rows) and {row["form"] for row in result} == {
        "plain",
        "psm",
        "spm",
    }
    for row in result:
        actual = tuple(
            row[name]
            for name in ("n_units", "form", "prefix_chars", "middle_chars", "output")
        )
        assert actual == reference_fim_transform(
            row["doc_id"], row["text"], unit, percent
        )
        assert (
            row["restored"] == (row["text"] or "")
            and row["_text"] == row["_cuts"] == "own"
        )
    assert_extra_columns_unchanged(result)


def test_accepts_custom_sentinels_unless_ambiguous(spark):
    sentinels = fim.Sentinels("<|pre|>", "<|suf|>", "<|mid|>")
    docs = make_documents(spark, enumerate(["a <P> |> b <|pre c"] * 20))
    result = fim.restore_texts(
        fim.apply_fill_in_middle(docs, fim.characters, 100, sentinels=sentinels),
        sentinels,
    )
    assert (
        result.filter(
            "form != 'plain' AND contains(output, '<|mid|>') AND restored = text"
        ).count()
        == 20
    )
    for ambiguous in (
        ("##", "<S>", "<M>"),
        ("<P>", "<P>", "<M>"),
        ("ab", "bc", "<M>"),
        ("", "<S>", "<M>"),
    ):
        with pytest.raises(ValueError, match="mistaken"):
            fim.Sentinels(*ambiguous)


def test_invalid_utf8_is_replaced_before_splitting(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'6120FF2062' AS STRING) AS text")
    assert collect_tuples(
        fim.restore_texts(fim.apply_fill_in_middle(docs, percent=100)),
        "n_units",
        "restored",
    ) == [(3, "a \N{REPLACEMENT CHARACTER} b")]


def test_empty_input_returns_empty_result(spark):
    assert (
        fim.restore_texts(fim.apply_fill_in_middle(make_documents(spark, []))).collect()
        == []
    )


def test_digest_query_matches_sql_definition_without_shuffle(spark, sample):
    result = queries.fill_in_middle_digests(spark, sample)
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("ArrowEvalPython") == 1
    )
    assert collect_tuples(result) == run_sql_definition(
        sample, "fill_in_middle_digests"
    )
