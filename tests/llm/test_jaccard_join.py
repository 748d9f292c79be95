"""Tests that the metric-space similarity join matches a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from perpupil.llm import jaccard_join, queries
from perpupil.llm.blocks import meet_in_blocks
from perpupil.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from perpupil.llm.voronoi import JaccardSpace, ShingleSets
from tests.llm.support import (
    assert_extra_columns_unchanged,
    run_sql_definition,
    make_documents,
    get_physical_plan,
    random_text,
    random_words,
)
from tests.support import collect_dicts, collect_tuples


def shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def find_similar_pairs(
    sets: dict[int, set], threshold_percent: int = 80
) -> list[tuple[int, int]]:
    pairs = combinations(sorted(node for node in sets if sets[node]), 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    ]


def brute_force(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in sets}
    for left, right in find_similar_pairs(sets):
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return sorted(
        (doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id in sets
    )


@pytest.fixture(scope="module")
def tangle() -> dict[int, str]:
    """Build a chain of overlapping texts with gaps, plus a cluster of variants, many just below the threshold."""
    rng = random.Random(1)
    chain_words = random_words(1, 900)
    template_words = random_words(2, 90)
    texts = {
        " ".join(chain_words[start : start + 49])
        for start in rng.sample(range(850), 330)
    }
    for variant in range(150):
        edit_positions = rng.sample(range(len(template_words)), 1 + variant % 3)
        texts.add(
            " ".join(
                "changed" if i in edit_positions else word
                for i, word in enumerate(template_words)
            )
        )
    return dict(zip(rng.sample(range(-500, 500), len(texts)), sorted(texts)))


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_each_similar_pair_is_found_in_exactly_one_region(percent):
    rng = random.Random(percent)
    sets = {
        node: set(range(start := rng.randrange(600), start + rng.randint(18, 24)))
        for node in range(500)
    }
    sizes = np.array([len(shingle_set) for shingle_set in sets.values()])
    members = np.concatenate([list(shingle_set) for shingle_set in sets.values()])
    region = ShingleSets(np.arange(500), sizes, np.zeros(500, int), members, sizes)
    batches = list(JaccardSpace(percent, spanning=False).join(region, 0))
    assert sorted(
        pair
        for larger_ids, smaller_ids in batches
        for pair in zip(smaller_ids, larger_ids)
    ) == find_similar_pairs(sets, percent)
    assert percent == 50 or len(batches) > 10


@pytest.mark.parametrize("capacity", [2**19, 20_000])
def test_groups_match_brute_force_with_in_task_or_shuffle_splits(
    spark, tangle, capacity, monkeypatch
):
    monkeypatch.setattr("perpupil.llm.shingles.CHUNK_BYTES", capacity)
    monkeypatch.setattr("perpupil.llm.shingles.TEXT_BYTES_PER_BUCKET", 2 * capacity)
    result = near_duplicate_groups(
        make_documents(spark, tangle.items()), capacity=capacity
    )
    assert collect_tuples(
        result, "doc_id", "n_shingles", "component_id"
    ) == brute_force(tangle)


def test_similar_pairs_returns_each_pair_once(spark, tangle):
    duplicates = [(doc_id + 1000, text) for doc_id, text in tangle.items()]
    result = collect_tuples(
        similar_pairs(
            make_documents(spark, [*tangle.items(), *duplicates]), capacity=20_000
        )
    )
    assert result == find_similar_pairs(
        {doc_id: shingles(text) for doc_id, text in tangle.items()}
    )


def test_comparisons_scale_linearly_for_texts_with_shared_paragraphs(
    spark, monkeypatch
):
    comparisons = {}

    def count_comparisons(members, visitors, *args):
        comparisons[num_docs] = (
            comparisons.get(num_docs, 0)
            + members.select("cell").join(visitors.select("cell"), "cell").count()
        )
        return meet_in_blocks(members, visitors, *args)

    monkeypatch.setattr(jaccard_join, "meet_in_blocks", count_comparisons)
    for num_docs in (4_000, 1_000):
        rng, paragraphs = random.Random(num_docs), [
            random_text(seed, 60) for seed in range(num_docs // 4)
        ]
        texts = {
            doc_id: " ".join(rng.sample(paragraphs, 8)) for doc_id in range(num_docs)
        }
        texts |= {
            -doc_id: f"{texts[doc_id]} and more" for doc_id in range(1, num_docs, 20)
        }
        result = near_duplicate_groups(
            make_documents(spark, texts.items()), capacity=100_000
        )
    assert collect_tuples(
        result, "doc_id", "n_shingles", "component_id"
    ) == brute_force(texts)
    assert (
        comparisons[1_000] < 1_000**2 / 5
        and comparisons[4_000] < 6 * comparisons[1_000]
    )


def test_edge_cases_are_grouped_and_deduplicated(spark):
    long_text = random_text(1, 60_000)
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (4, " \n", 0, 4),
        (5, "One  two", 1, 5),
        (5, "One  two", 1, 5),
        (None, "one\tTWO", 1, 5),
        (6, "two one", 1, 6),
        (7, "É", 1, 7),
        (8, "é", 1, 8),
        (10, "a b c d e f g h i", 5, 9),
        (9, "a b c d e f g h", 4, 9),
        (11, "a b c d e f g", 3, 11),
        (13, long_text, 59_996, 12),
        (12, long_text + " more", 59_997, 12),
        (None, "nobody's", 1, None),
    ]
    docs = make_documents(spark, [case[:2] for case in cases])
    grouped_rows = collect_dicts(near_duplicate_groups(docs))
    actual = [
        (row["doc_id"], row["text"], row["n_shingles"], row["component_id"])
        for row in grouped_rows
    ]
    assert sorted(actual, key=str) == sorted(cases, key=str)
    deduplicated_rows = collect_dicts(drop_near_duplicates(docs).orderBy("doc_id"))
    assert [row["doc_id"] for row in deduplicated_rows] == [
        None,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        11,
        12,
    ]
    assert_extra_columns_unchanged(grouped_rows + deduplicated_rows)


def test_deduplicates_by_id_without_window_when_ids_are_unique(spark):
    duplicate_text = random_text(1, 50)
    unique_text = random_text(2, 50)
    rows = [
        (3, duplicate_text),
        (2, duplicate_text),
        (None, duplicate_text),
        (4, f"{duplicate_text} more"),
        (5, unique_text),
        (6, None),
        (7, None),
    ]
    deduplicated_df = drop_near_duplicates(make_documents(spark, rows))
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (2,),
        (5,),
        (6,),
        (7,),
    ] and "Window" not in get_physical_plan(deduplicated_df)


def test_empty_input_returns_empty_result(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force_and_sql_definition(spark, sample, sample_texts):
    assert (
        collect_tuples(queries.jaccard_join(spark, sample))
        == brute_force(sample_texts)
        == run_sql_definition(sample, "jaccard_join")
    )
