"""Tests that language posteriors match a pure-Python reference. Each text is a synthetic list of log-likelihoods."""

from __future__ import annotations

import math
import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import from_json

from perpupil.llm.language import (
    DECLARED_LANGUAGE_RELIABILITY,
    SMOOTHING_PSEUDOCOUNT,
    OUTLIER_SHARE,
    identify_languages,
    filter_by_language,
)
from tests.support import make_df, collect_tuples

LANGUAGES = ("de", "en", "fr")
MODEL = SimpleNamespace(
    languages=LANGUAGES,
    log_likelihoods=lambda spark, text: from_json(text, "array<double>"),
)
EVIDENCE_SCHEMA = "key int, text string, declared string, address string"


def posterior(rows: list[tuple], key: int) -> list[float]:
    _, scores, declared, host = rows[key]
    votes = [
        (
            LANGUAGES[row_scores.index(max(row_scores))],
            row_declared,
            (*(row_host or "..").split(".")[::-1], row_key),
        )
        for row_key, row_scores, row_declared, row_host in rows
    ]
    path, joint_probs = votes[key][2], []
    for language, score in zip(LANGUAGES, scores):
        declarations = [
            row_declared for vote, row_declared, _ in votes if vote == language
        ]
        prior = (len(declarations) + 1) / (len(votes) + len(LANGUAGES))
        for depth in range(1, 4) if host else ():
            sibling_votes = [
                vote
                for vote, _, row_path in votes
                if row_path[:depth] == path[:depth] and row_path[depth] != path[depth]
            ]
            prior = (sibling_votes.count(language) + SMOOTHING_PSEUDOCOUNT * prior) / (
                len(sibling_votes) + SMOOTHING_PSEUDOCOUNT
            )
        declared_prior = DECLARED_LANGUAGE_RELIABILITY * (declared == language) + (
            1 - DECLARED_LANGUAGE_RELIABILITY
        ) / len(LANGUAGES)
        declared_likelihood = (
            declarations.count(declared) + SMOOTHING_PSEUDOCOUNT * declared_prior
        ) / (len(declarations) - declarations.count(None) + SMOOTHING_PSEUDOCOUNT)
        prior = (1 - OUTLIER_SHARE) * prior + OUTLIER_SHARE / len(LANGUAGES)
        joint_probs.append(
            math.exp(score) * (declared_likelihood if declared else 1) * prior
        )
    return [prob / sum(joint_probs) for prob in joint_probs]


def test_text_declaration_and_host_are_fused_by_bayes_rule(spark):
    rng = random.Random(4)
    hosts = [
        None,
        *(
            f"{host}.{domain}.{suffix}"
            for host in "ab"
            for domain in ("one", "two")
            for suffix in LANGUAGES
        ),
    ]
    rows = []
    for key in range(400):
        host = rng.choice(hosts)
        scores = [rng.gauss(str(host).endswith(language), 1) for language in LANGUAGES]
        rows.append((key, scores, rng.choice([None, *LANGUAGES]), host))
    evidence = make_df(
        spark,
        EVIDENCE_SCHEMA,
        [(key, str(scores), declared, host) for key, scores, declared, host in rows],
    )
    result = collect_tuples(
        identify_languages(evidence, MODEL),
        "key",
        "language",
        "confidence",
        "text_language",
    )
    for key, language, confidence, _ in result:
        expected_probs = posterior(rows, key)
        assert (language, confidence) == (
            LANGUAGES[expected_probs.index(max(expected_probs))],
            pytest.approx(max(expected_probs)),
        )
    assert (
        sum(language != text_language for _, language, _, text_language in result) > 20
    )


def test_ties_are_broken_alphabetically(spark):
    # Each language gets one vote, so the priors are equal.
    rows = [
        (0, "[-9, 0, 0]", None, None),
        (1, "[0, -9, -9]", None, None),
        (2, "[-9, -9, 0]", None, None),
    ]
    assert collect_tuples(
        identify_languages(make_df(spark, EVIDENCE_SCHEMA, rows), MODEL),
        "key",
        "language",
    )[0] == (0, "en")


def test_filters_by_language_without_source_column(spark):
    docs = make_df(
        spark, "doc_id long, text string", [(1, "[0, -9, -9]"), (2, "[-9, 0, -9]")]
    )
    assert collect_tuples(filter_by_language(docs, MODEL, ["en"]), "doc_id") == [(2,)]
