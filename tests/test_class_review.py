"""Tests for the class review, district explainers, category lists and related reports, with hand-computed expected values."""

from __future__ import annotations

from pathlib import Path

import pytest
from perpupil.classes import queries as classes
from perpupil.expenses import explainers, reports
from perpupil.plans import jobs, tables
from perpupil.plans.base import Options
from perpupil.sources.inputs import Inputs
from perpupil.sources.results import Results
from tests import tiny_state
from tests.support import make_df, collect_tuples, write_inputs
from tests.tiny_state import make_category, make_licence_record, make_class_row


def test_district_explainer_fully_overrides_state_explainer_for_that_district_only(
    spark, tmp_path
):
    state_explainer = {
        "expense_category": "Supplies",
        "explainer": {"allocated_to": "All", "why": "Used by all"},
    }
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path, spending_categories=[make_category("L99", None) | state_explainer]
        ),
    )
    (partition_dir := tmp_path / "district_explainers.csv/district_id=1").mkdir(
        parents=True
    )
    (partition_dir / "own.csv").write_text(
        "row_no,subcode,expense_category,allocated_to,why\n"
        "2,L99,Books,Readers,\n1,L99,Old,Old,Old\n3,Z01,Clubs,Not Allocated,\n4,Z02,,,\n"
    )
    expense_rows = [(1, "L99", 5), (1, "Z01", 6), (2, "L99", 7), (2, "Z01", 8)]
    matrix = make_df(
        spark, "district_id BIGINT, subcode STRING, total INT", expense_rows
    )
    sources = inputs["spending_categories"], inputs["district_explainers"]
    assert collect_tuples(explainers.merge_explainers(matrix, *sources)) == [
        (1, "L99", "district", "Books", "Readers", None, 5, "incomplete"),
        (1, "Z01", "district", "Clubs", "Not Allocated", None, 6, None),
        (1, "Z02", "district", None, None, None, 0, "incomplete"),
        (2, "L99", "state", "Supplies", "All", "Used by all", 7, None),
        (2, "Z01", None, None, None, None, 8, "missing"),
    ]
    gaps = collect_tuples(explainers.explainer_gaps(matrix, *sources))
    assert gaps == [(1, "L99", "incomplete", 5), (2, "Z01", "missing", 8)]
    unexplained = reports.unexplained_subcodes(
        matrix.selectExpr("*", "'' AS expense_category"), *sources
    )
    assert collect_tuples(unexplained, "district_id", "subcode") == [(2, "Z01")]


def test_charter_only_categories_are_exported_as_zero_filled_columns(spark, tmp_path):
    category_lists = {
        "district_category_list": [("F99",), ("L99",)],
        "charter_category_list": [("L99",), ("U01",), ("H90",), ("H90",), (None,)],
    }
    inputs = Inputs(
        spark, write_inputs(tmp_path, **tiny_state.tables(), **category_lists)
    )
    results = Results(spark, str(tmp_path / "out"))
    fields = ["row_id", "class_sgp", "F99", "H90", "L99", "U01"]
    report = jobs.publish_padded_export(inputs, results, Options(class_fields=fields))
    assert collect_tuples(report.filter("lea_code = 'AAAA' OR subcode = 'F99'")) == [
        ("AAAA", "F99", 1, "district", False, 0),
        ("AAAA", "H90", 2, "charter", True, 3),
        ("AAAA", "L99", 3, "district", False, 0),
        ("AAAA", "U01", 4, "charter", True, 3),
        ("BBBB", "F99", 1, "district", True, 1),
    ]
    (export_file,) = Path(results.latest_folder(tables.CLASS_EXPORT)).glob(
        "district=bbbb/*.txt"
    )
    assert export_file.read_text().splitlines() == [
        "|".join(fields),
        "4||0.0|0.0|70.0|0.0",
    ]
