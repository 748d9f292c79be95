"""Tests that shingle frequencies are computed over the whole corpus, regardless of chunking."""

from __future__ import annotations

from collections import Counter

import pytest

from perpupil.llm import shingles
from perpupil.scratch import materialize
from tests.llm.support import get_physical_plan, random_words
from tests.support import make_df, collect_dicts

STORY = random_words(3, 400)
TEXTS = [" ".join(STORY[start : start + 12 + start % 30]) for start in range(0, 360, 3)]


def materialize_texts(spark, num_files: int):
    rows = [(node, text, len(text.encode())) for node, text in enumerate(TEXTS)]
    return materialize(
        make_df(spark, "node long, text string, n_bytes int", rows).repartition(
            num_files
        ),
        "texts",
    )


@pytest.mark.parametrize(("chunk_bytes", "files"), [(1, 1), (2_000, 7), (10**9, 7)])
def test_shared_shingles_are_sorted_rarest_first_regardless_of_chunking(
    spark, monkeypatch, chunk_bytes, files
):
    monkeypatch.setattr(shingles, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(shingles, "TEXT_BYTES_PER_BUCKET", 5_000)
    shingle_sets = [shingles.hash_shingles(text.encode(), 5).tolist() for text in TEXTS]
    doc_freq = Counter(
        shingle for doc_shingles in shingle_sets for shingle in doc_shingles
    )
    expected = [
        {
            "node": node,
            "size": len(doc_shingles),
            "shingles": sorted(
                (s for s in doc_shingles if doc_freq[s] > 1), key=doc_freq.get
            ),
        }
        for node, doc_shingles in enumerate(shingle_sets)
    ]
    assert (
        collect_dicts(
            shingles.find_shared_shingles(
                materialize_texts(spark, files), 5, 1
            ).orderBy("node")
        )
        == expected
    )


def test_counting_shuffles_shingle_lists_but_not_text(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        shingles,
        "materialize",
        lambda df, label: plans.append(get_physical_plan(df)) or df,
    )
    shingles.find_shared_shingles(materialize_texts(spark, 2), 5, 80)
    assert (
        plans[0].count("Exchange")
        == plans[0].count("Exchange hashpartitioning(bucket")
        == 1
    )
