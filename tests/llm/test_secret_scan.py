"""Tests that the trigram-indexed secret scan matches a full scan with every pattern.

All credentials in this file are fake.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perpupil.llm import queries
from perpupil.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    Rule,
    find_secrets,
    mask_secrets,
)
from perpupil.llm.trigram_index import build_index, mark_candidates
from perpupil.llm.trigram_query import MATCH_ALL, Query, trigram_query
from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_documents,
    get_physical_plan,
    random_text,
)
from tests.support import collect_dicts, collect_tuples

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "X7" * 8
SAMPLE_SECRETS = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "github_token": "ghp_" + "x" * 36,
    "slack_token": "xoxb-" + "x" * 12,
    "stripe_key": "sk_live_" + "x" * 16,
    "google_key": "AIza" + "x" * 35,
    "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "url_password": "postgres://user:made-up@db.example.com",
}
FRAGMENTS = [
    "PassWord",
    "passwd",
    "api_key",
    "APIKEY",
    "toKen",
    "toKen",
    "secret",
    *"=:\"' \né🙂",
    "abc",
    HEX,
    HEX[1:],
]
FRAGMENTS += [ACCESS, ACCESS[:-1], " = ", "hunter2"]


def brute_force(text: str | None, rules=DEFAULT_RULES) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(rule.group), rule_index, rule.kind, match.end(rule.group))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def get_secret_spans(row: dict) -> list[tuple]:
    return [tuple(span.values()) for span in row["secrets"]]


def satisfies(text: str, term: Query | str) -> bool:
    if isinstance(term, str):
        return term in text.encode("ascii", "replace").decode().lower()
    return (all if term.needs_all else any)(
        satisfies(text, subterm) for subterm in term.terms
    )


pattern_strategy = st.recursive(
    st.sampled_from(["a", "Bc", "abc", "é", "[ab]", "[^a]", "[a-c]", ".", r"\d"]),
    lambda children: st.tuples(
        st.sampled_from(["{}{}", "({}|{})", "({})?{}", "({})+{}", "{}({}){{2,4}}"]),
        children,
        children,
    ).map(lambda parts: parts[0].format(*parts[1:])),
    max_leaves=8,
)


@settings(max_examples=150, deadline=None, database=None)
@given(pattern_strategy, st.data())
def test_text_matching_regex_satisfies_trigram_query(pattern, data):
    assert satisfies(
        data.draw(st.from_regex(pattern, alphabet="aBbcé1 ")), trigram_query(pattern)
    )


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "abc|x", "(abc)*", r"\p{L}abc", "[a[bc]]def", "(?iu)token"],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in DEFAULT_RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert trigram_query("AKIA[A-Z0-9]+") == Query(True, frozenset({"aki", "kia"}))


def test_persisted_index_selects_candidates_for_new_patterns(spark, tmp_path):
    docs = make_documents(
        spark,
        [
            (-1, "kia aki"),
            (63, "aki"),
            (64, "x" * 510 + "AKIA"),
            (65, "pin 1234"),
            (2**40, "Akia"),
        ],
    )
    build_index(docs).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    marked = mark_candidates(docs, index, [trigram_query("AKIA")], "marks")
    assert collect_tuples(marked.where("marks[0]"), "doc_id") == [
        (-1,),
        (64,),
        (2**40,),
    ]
    actual = collect_dicts(
        find_secrets(docs, [Rule("pin", r"pin (\d{4})", group=1)], index).where(
            "size(secrets) > 0"
        )
    )
    assert [(row["doc_id"], get_secret_spans(row)) for row in actual] == [
        (65, [("pin", 4, 8)])
    ]


def test_spans_use_code_point_offsets_and_overlaps_merge_into_one_mask(spark):
    cases = {
        f'🙂 Token = "{HEX}" é': (
            [("assign", 11, 35), ("hex", 11, 35)],
            '🙂 Token = "#" é',
        ),
        f"secret=x{HEX}x{ACCESS}x\ufeff!": (
            [("assign", 7, 54), ("hex", 8, 32), ("access", 33, 53)],
            "secret=#\ufeff!",
        ),
        f"{HEX}{ACCESS}": ([("hex", 0, 24), ("access", 24, 44)], "##"),
        "passwd=token: hunter2": ([], "passwd=token: hunter2"),
        None: ([], None),
    }
    masked = collect_dicts(
        mask_secrets(
            find_secrets(make_documents(spark, enumerate(cases))), "#"
        ).orderBy("doc_id")
    )
    assert [(get_secret_spans(row), row["text"]) for row in masked] == list(
        cases.values()
    )


def test_edge_case_and_very_long_rows_match_brute_force(spark):
    rng = random.Random(1)
    rows = [(100 + n, "".join(rng.choices(FRAGMENTS, k=25))) for n in range(300)]
    rows += [
        (1, None),
        (2, ""),
        (None, ACCESS),
        (None, "clean"),
        (3, ACCESS),
        (3, ACCESS),
        (3, "clean"),
    ]
    rows += [
        (4, random_text(1, 40_000) + " token=hunter2"),
        (5, "é token=hunter2 " * 5000),
        (6, " ".join(SAMPLE_SECRETS.values())),
    ]
    actual = collect_dicts(find_secrets(make_documents(spark, rows)))
    assert len(actual) == len(rows)
    assert_extra_columns_unchanged(actual)
    assert [get_secret_spans(row) for row in actual] == [
        brute_force(row["text"]) for row in actual
    ]
    assert {span[0] for row in actual for span in get_secret_spans(row)} == {
        rule.kind for rule in DEFAULT_RULES
    }
    assert mask_secrets(find_secrets(make_documents(spark, []))).isEmpty()


def test_sample_matches_brute_force_without_python_udfs(spark, sample, sample_texts):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    def build_expected_report(text: str) -> tuple:
        base_spans = brute_force(text, BASE_RULES)
        counts = (
            sum(span[0] == kind for span in base_spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            *counts,
            hashlib.sha256(format_spans(base_spans).encode()).hexdigest(),
            format_spans(brute_force(text)),
        )

    result = queries.secret_scan(spark, sample)
    assert collect_tuples(result) == sorted(
        (doc_id, *build_expected_report(text)) for doc_id, text in sample_texts.items()
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))


def test_url_password_is_masked_regardless_of_length(spark):
    # These credentials are fake.
    docs = make_documents(spark, [(1, f"ftp://{'u' * 100}:{'p' * 300}@example.com")])
    assert (
        collect_dicts(mask_secrets(find_secrets(docs)))[0]["text"]
        == f"ftp://{'u' * 100}:[REDACTED]@example.com"
    )


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    texts = [f'🙂 Token = "{HEX}" é', "password=short", f"api_key:{ACCESS}", None]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (1, 0, 1, "assign:2:35,hex:11:35"),
        (0, 0, 0, ""),
        (1, 1, 0, "assign:0:28,access:8:28"),
        (0, 0, 0, ""),
    ]
    assert collect_tuples(queries.secret_scan(spark, str(tmp_path))) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(expected)
    ]
