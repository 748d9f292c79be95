"""Tests that spelling variant groups match an all-pairs comparison. All words are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, permutations

import pytest

from perpupil.llm.part_enum import PartEnum, generate_candidate_pairs
from perpupil.llm.spelling import count_words, group_variants, extract_words
from tests.llm.support import make_documents
from tests.support import make_df, collect_tuples

WORDS_SCHEMA = "word string, n long"


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return len(longer) == len(shorter) + 1 and shorter in (
        longer[:i] + longer[i + 1 :] for i in range(len(longer))
    )


def brute_force(counts: dict[str, int], dominance: int = 10) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    preferred_forms = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        preferred_forms[word] = (
            best if best and counts[best] >= dominance * counts[word] else None
        )

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if preferred_forms[word] else word

    return sorted(
        (
            w,
            preferred_forms[w],
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(preferred_forms[w]),
        )
        for w, n in counts.items()
    )


@pytest.mark.parametrize(
    "scheme", [PartEnum(1, 3), PartEnum(1, 6), PartEnum(2, 3), PartEnum(3, 1)]
)
@pytest.mark.parametrize("distance", [1, 2])
def test_at_least_one_projection_excludes_all_differing_parts(scheme, distance):
    for differing_parts in combinations(range(scheme.groups * scheme.parts), distance):
        assert any(
            projection and not set(projection) & set(differing_parts)
            for projection in scheme.projections(distance)
        )


@pytest.mark.parametrize(
    ("scheme", "block_words"),
    [(PartEnum(), 10_000), (PartEnum(2, 2), 40), (PartEnum(1, 3), 1)],
)
def test_dense_vocabulary_matches_brute_force_for_each_scheme(
    spark, scheme, block_words
):
    rng = random.Random(1)
    counts = {
        "".join(rng.choices("abcé😀", k=rng.randint(1, 6))): 2 ** rng.randrange(12)
        for _ in range(1_200)
    }
    actual = group_variants(
        make_df(spark, WORDS_SCHEMA, counts.items()),
        dominance=2,
        scheme=scheme,
        block_words=block_words,
    )
    assert collect_tuples(actual) == brute_force(counts, dominance=2)


def test_grouping_handles_ties_chains_duplicates_and_nulls(spark):
    chain_counts = {"x" * length: 10**length for length in range(1, 19)}
    tie_counts = {
        "colour": 3,
        "colours": 30,
        "Colour": 30,
        "cloour": 999,
        "flavor": 3,
        "flavour": 29,
    }
    rows = [
        *chain_counts.items(),
        *(tie_counts | {"colour": 1}).items(),
        ("colour", 2),
        (None, 5),
        ("", 5),
        ("color", None),
    ]
    actual = collect_tuples(
        group_variants(
            make_df(spark, WORDS_SCHEMA, rows).selectExpr(
                "*", "1 AS form", "2 AS block", "3 AS other"
            )
        )
    )
    assert actual == brute_force(chain_counts | tie_counts)
    assert ("colour", "Colour", "Colour", 3, 2, 30) in actual and (
        "x",
        "xx",
        "x" * 18,
        10,
        1,
        100,
    ) in actual


def test_edge_case_documents_and_very_long_words_are_counted_without_truncation(spark):
    long_word = "".join(random.Random(2).choices("abcdefgh", k=200_000))
    typos = [
        long_word[:150_000] + long_word[150_001:],
        long_word[:9] + "z" + long_word[10:],
        long_word[::-1],
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, "ÉLÉPHANT,éléphant2short"),
        *[(3, " ".join([*typos, "ÉlÉphant"]))] * 2,
    ]
    words = count_words(
        extract_words(make_documents(spark, [*rows, (4, f"{long_word}\n" * 20)]))
    )
    assert sorted(
        collect_tuples(group_variants(words)),
        key=lambda row: [*typos, long_word, "ÉlÉphant"].index(row[0]),
    ) == [
        (typos[0], long_word, long_word, 2, 1, 20),
        (typos[1], long_word, long_word, 2, 1, 20),
        (typos[2], None, typos[2], 2, 0, None),
        (long_word, None, long_word, 20, 2, None),
        ("ÉlÉphant", None, "ÉlÉphant", 3, 0, None),
    ]


def test_anagrams_do_not_produce_quadratic_candidate_pairs(spark):
    anagrams = [
        ("samestart" + "".join(suffix), 2) for suffix in permutations("abcdefg")
    ]
    candidates = generate_candidate_pairs(
        make_df(spark, WORDS_SCHEMA, anagrams), PartEnum(1, 3), block_words=32
    )
    assert candidates.count() < 3 * 32 * len(anagrams)


def test_signatures_prune_most_pairs_within_a_block(spark, sample_texts):
    words = sorted(
        {
            word
            for text in sample_texts.values()
            for word in re.findall(r"\b[a-z]{8}\b", text)
        }
    )[:1_000]
    candidates = generate_candidate_pairs(
        make_df(spark, WORDS_SCHEMA, [(word, 2) for word in words]),
        PartEnum(),
        block_words=1_000,
    )
    assert 0 < candidates.distinct().count() < len(words) ** 2 / 2 / 20


def test_empty_input_returns_empty_output(spark):
    assert group_variants(
        count_words(extract_words(make_documents(spark, [])))
    ).isEmpty()


def test_sample_long_words_match_brute_force(spark, sample_texts):
    tokens = (
        token
        for text in sample_texts.values()
        for token in re.findall("[A-Za-zÀ-ÿ]{11,}", text)
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    words = count_words(
        extract_words(make_documents(spark, sample_texts.items())),
        min_length=11,
        min_count=1,
    )
    assert collect_tuples(group_variants(words, dominance=2)) == brute_force(
        counts, dominance=2
    )


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="at least one part"):
        PartEnum(1, 2)
    with pytest.raises(ValueError, match="circle"):
        group_variants(make_df(spark, WORDS_SCHEMA, []), dominance=1)
