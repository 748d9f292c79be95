"""Tests for reporting exported, dropped and missing fields in the expense and class exports."""

from __future__ import annotations

import pytest

from perpupil.cli import main
from tests import tiny_state
from tests.support import collect_tuples, write_inputs


@pytest.fixture
def coverage(spark, tmp_path):
    """Run a command with a field list and return each field's status, position and filled row count for district 1."""

    def run_report(command: str, option: str, fields: list[str]) -> dict[str, list]:
        input_dir = write_inputs(tmp_path, **tiny_state.tables())
        field_list_path = tmp_path / "list.csv"
        output_path = tmp_path / "out"
        field_list_path.write_text("\n".join(["field", *fields]))
        main([command, input_dir, f"{option}={field_list_path}", f"--to={output_path}"])
        report_df = spark.read.parquet(str(output_path)).filter("district_id = 1")
        return {
            field: values
            for field, *values in collect_tuples(
                report_df, "field", "status", "field_position", "filled_rows"
            )
        }

    return run_report


def test_reports_expense_columns_omitted_from_field_list(coverage):
    report = coverage("export-fields", "--expense-fields", ["total", "colour"])
    assert report["total"][:2] == ["exported", 1]
    assert report["colour"] == ["missing", 2, 0]
    assert report["fiscal_year"] == ["dropped", None, report["total"][2]]


def test_reports_class_columns_and_categories_omitted_from_field_list(coverage):
    report = coverage(
        "class-export-fields", "--class-fields", ["row_id", "colour", "all_nocd"]
    )
    assert report["row_id"] == ["exported", 1, 3]
    assert report["colour"] == ["missing", 2, 0]
    assert report["all_nocd"] == ["exported", 3, 3]
    assert report["L99"] == report["teacher_id"] == ["dropped", None, 3]
