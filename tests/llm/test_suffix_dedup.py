"""Tests for suffix sorting and byte-exact removal of repeated substrings."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perpupil.llm import queries
from perpupil.llm.suffix_dedup import remove_repeats
from perpupil.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, DifferenceCoverSample
from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_documents,
    random_text,
)
from tests.support import collect_dicts, collect_tuples


def brute_force(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes of each document, keyed by doc_id."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(content[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], kept_bytes
    return results


def index_results_by_doc_id(rows: list[dict]) -> dict[int, tuple[list, bytes]]:
    return {
        row["doc_id"]: (
            [tuple(span.values()) for span in row["removed_spans"]],
            row["kept"],
        )
        for row in rows
    }


def test_difference_cover_yields_each_nonzero_difference_once():
    assert sorted(
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER if a != b
    ) == list(range(1, PERIOD))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\0" * 15, b"a", b"\xff", b"ab" * 20, b"aab" * 9]),
        max_size=12,
    ),
    st.data(),
)
def test_sorts_any_subset_of_suffixes(parts, data):
    text = b"".join(parts) + data.draw(st.sampled_from([b"\0", b"a"]))
    positions = np.arange(len(text))[:: data.draw(st.sampled_from([1, -1, 3, PERIOD]))]
    assert positions[DifferenceCoverSample(text).order(positions)].tolist() == sorted(
        positions, key=lambda start: text[start:]
    )


def test_edge_case_rows_match_brute_force(spark):
    passage = random_text(1, 60).replace("é", "e")
    long_text = random_text(2, 30_000)
    texts = {
        -5: passage,
        1: f"[{passage[:100]}|{passage[200:299]}]",
        2: "a" * 100_000,
        3: "na " * 34 + "n",
        4: long_text + long_text[65_000:66_000],
        5: "日" + passage[100:250] + "本",
        6: "工" + passage[100:250] + "未",
        7: random_text(3, 12),
        8: random_text(4, 12),
        9: random_text(3, 12) + random_text(4, 12),
        10: None,
        11: "",
        12: long_text,
    }
    actual = collect_dicts(remove_repeats(make_documents(spark, texts.items())))
    assert_extra_columns_unchanged(actual)
    assert index_results_by_doc_id(actual) == brute_force(texts, 100)
    spans = [index_results_by_doc_id(actual)[doc_id][0] for doc_id in (-5, 1, 2, 3, 9)]
    assert spans == [[], [(1, 101)], [(1, 100_000)], [(3, 103)], []]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text_a = random_text(1, 40)
    text_b = random_text(2, 40)
    rows = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (8, text_b + "!"),
        (8, text_b + "?"),
    ]
    actual = collect_tuples(
        remove_repeats(make_documents(spark, rows)).selectExpr("doc_id", "length(kept)")
    )
    size_a = len(text_a.encode())
    size_b = len(text_b.encode())
    assert actual == [(7, size_a), (7, size_a), (8, 1), (8, size_b + 1), (None, 0)]
    assert remove_repeats(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("length", [12, 100])
def test_splitting_oversized_buckets_preserves_results(spark, length):
    rng = random.Random(length)
    passage = random_text(0, length // 4)
    texts = {
        n: random_text(n, length // 6) + passage + random_text(-n - 500, length // 6)
        for n in range(1, 60)
    }
    texts |= {n: "".join(rng.choices(["a" * 7, "b"], k=40)) for n in range(100, 120)}
    texts |= dict.fromkeys(range(200, 230), passage)
    actual = collect_dicts(
        remove_repeats(
            make_documents(spark, texts.items()), length, bucket_bytes=24 * length
        )
    )
    assert index_results_by_doc_id(actual) == brute_force(texts, length)


def test_sample_matches_brute_force(spark, sample, sample_texts):
    expected = []
    for doc_id, (spans, kept_bytes) in brute_force(sample_texts, 100).items():
        size = len(sample_texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert collect_tuples(queries.suffix_dedup(spark, sample)) == expected
