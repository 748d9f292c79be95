"""Tests that documents shortened by line dedup are dropped only if their originals are near-duplicates."""

from __future__ import annotations

from perpupil.llm.remains import deduplicate_by_originals
from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_documents,
    get_physical_plan,
    random_text,
)
from tests.support import collect_dicts

STORY = random_text(1, 200)
SAGA = random_text(2, 20_000)

# Each case is (doc_id, original text, current text, whether the row is kept).
CASES = [
    (1, f"{STORY}\nread on", "read on", False),
    (1, f"{STORY}\nread on", "read on", False),
    (2, f"{STORY}\nthe end", f"{STORY}\nthe end", True),
    (2, f"{STORY}\nthe end", f"{STORY}\nthe end", True),
    (3, STORY, STORY, False),
    # Identical text after line dedup must not merge this group with the one above.
    (4, f"{SAGA}\nread on", "read on", False),
    (5, SAGA, SAGA, True),
    (6, STORY, "not cut from the original with this id", True),
    (7, f"{STORY}\nambiguous", "ambiguous", True),
    (7, "ambiguous", "ambiguous", True),
    (None, f"{STORY}\nnameless", "nameless", True),
    (8, f"{random_text(8, 30)}\nalone", "alone", True),
    (9, None, None, True),
    (10, "", "", True),
    (11, "", "", True),
]


def test_keeps_most_complete_document_per_near_duplicate_group(spark):
    originals = make_documents(
        spark, [(doc_id, original_text) for doc_id, original_text, _, _ in CASES]
    )
    docs = make_documents(
        spark,
        [
            (12, "new"),
            *((doc_id, current_text) for doc_id, _, current_text, _ in CASES),
        ],
    )
    actual = collect_dicts(deduplicate_by_originals(docs, originals))
    expected = [
        (12, "new"),
        *(
            (doc_id, current_text)
            for doc_id, _, current_text, is_kept in CASES
            if is_kept
        ),
    ]
    assert sorted(((row["doc_id"], row["text"]) for row in actual), key=str) == sorted(
        expected, key=str
    )
    assert_extra_columns_unchanged(actual)


def test_output_plan_contains_no_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = make_documents(spark, [(1, STORY), (2, STORY)])
    deduplicated = deduplicate_by_originals(docs, docs)
    assert "Exchange" not in get_physical_plan(deduplicated)
    assert [row["doc_id"] for row in collect_dicts(deduplicated)] == [1]
