"""Tests for payroll results and review lists, using a small synthetic district with hand-computed values."""

from __future__ import annotations

import random

import pytest

from perpupil.operators.fuzzy import join_within_edits
from perpupil.payroll import intake, queries
from perpupil.sources import schemas
from perpupil.sources.results import Results
from tests.support import make_df, collect_tuples
from tests.tiny_state import make_licence_record, make_pay_line, make_class_row, tables


def test_segment_join_finds_all_pairs_within_three_edits(spark):
    def levenshtein(left: str, right: str) -> int:
        row = list(range(len(right) + 1))
        for left_char in left:
            prev_row, row = row, [row[0] + 1]
            for i, right_char in enumerate(right):
                row.append(
                    min(
                        row[i] + 1,
                        prev_row[i + 1] + 1,
                        prev_row[i] + (left_char != right_char),
                    )
                )
        return row[-1]

    rng = random.Random(3)
    texts = sorted(
        {"".join(rng.choices("aé😀", k=rng.randrange(13))) for _ in range(200)}
    )
    left_df, right_df = (
        make_df(spark, f"key INT, {name} STRING", [(1, text) for text in texts])
        for name in ("one", "other")
    )
    expected = [
        (left, right, edits)
        for left in texts
        for right in texts
        if (edits := levenshtein(left, right)) <= 3
    ]
    assert (
        collect_tuples(
            join_within_edits(left_df, right_df, ["key"], "one", "other", 3),
            "one",
            "other",
            "edits",
        )
        == expected
    )


def test_ingests_files_with_both_schemas_from_one_district(spark, tmp_path):
    district_dir = tmp_path / "deliveries" / "AAAA"
    district_dir.mkdir(parents=True)
    (district_dir / "old [2019].csv").write_text(
        ",".join(intake.SCHEMA_WITHOUT_LICENCES) + "\n1,2019,01,A,10-1-1-1-131,,5\n"
    )
    (district_dir / "new.csv").write_text(
        ",".join(intake.SCHEMA_WITH_LICENCES) + "\n2,2020,01,71,A,10-1-1-1-131,,6\n"
    )
    results = Results(spark, str(tmp_path / "out"))
    intake.ingest_payroll(
        str(district_dir.parent),
        make_df(spark, schemas.DISTRICTS, tables()["districts"]),
        results,
    )
    assert collect_tuples(
        results.read(intake.PAYROLL), "district_id", "licence_id", "amount"
    ) == [(1, 71, 6), (1, None, 5)]
