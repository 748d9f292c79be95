"""Tests for class results and review lists on a small synthetic district, with hand-computed expected values."""

from __future__ import annotations

import pytest

from perpupil.classes import queries, reports
from perpupil.sources import schemas
from tests.support import (
    make_df,
    run_queries_concurrently,
    collect_tuples,
    write_inputs,
)
from tests.tiny_state import make_licence_record, make_pay_line, make_class_row, tables


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    """Query results by name. Lane is excluded, Moss's only class has zero length, and student 1 transfers schools."""
    input_tables = tables()
    input_tables["class_file"] = [
        make_class_row(
            1, 1, 1, 71, school="Alder", school_course_title="Art", low_income=1
        ),
        make_class_row(
            2,
            2,
            1,
            71,
            school="Alder",
            school_course_title="art",
            special_ed="y",
            grade_level=None,
        ),
        make_class_row(
            3, 1, 2, 72, school="Alder", school_course_title="Math", low_income=0
        ),
        make_class_row(
            4,
            None,
            1,
            71,
            school="Alder",
            school_course_title="art",
            special_ed="Y",
            grade_level=6,
        ),
        make_class_row(
            5, 1, 3, 73, school_number="200", school="Oak", clength_student=0.0
        ),
        make_class_row(6, 9, 1, 71, school="Pre-school", grade_level=-1),
    ]
    input_tables["licences"].append(make_licence_record(73, "CY", "MOSS"))
    input_tables["payroll"].append(make_pay_line(5, "03", "Moss, Cy", 131, 500))
    input_tables["teacher_exclusions"] = [
        (71, 1, "Fall 2018"),
        (71, 1, "2020"),
        (72, 1, "2019-2021"),
        (73, 2, "ALL"),
    ]
    return run_queries_concurrently(
        spark,
        write_inputs(tmp_path_factory.mktemp("state"), **input_tables),
        queries.classes_dashboard_extract,
        queries.class_entity_split,
        queries.class_entity_remerge,
        queries.student_home_school,
        queries.teacher_pay_after_exclusions,
        queries.teacher_pay_conservation,
        queries.incourse_exclusion_check,
    )


def test_exclusion_zeroes_instructional_pay_and_reclassifies_benefits_once(found):
    pay_columns = [
        "inst_pay",
        "inst_benefits",
        "noninst_benefits",
        "total_instcomp",
        "total_comp",
    ]
    assert collect_tuples(
        found["teacher_pay_after_exclusions"], "teacher_id", "excluded", *pay_columns
    ) == [
        (71, True, 0, 0, 10_000, 0, 50_000),
        (72, False, 30_000, 0, 0, 30_000, 32_000),
        (73, False, 500, 0, 0, 500, 500),
    ]


def test_payroll_and_profile_reconcile_after_exclusions_unless_teacher_is_missing(
    spark, found
):
    assert collect_tuples(found["incourse_exclusion_check"]) == [
        (1, 2020, 50_000, 30_500, 30_500, True)
    ]
    payroll_schema = (
        "district_id INT, fiscal_year INT, teacher_id INT, incourse INT, amount INT"
    )
    teacher_schema = "district_id INT, school_year INT, teacher_id INT, excluded BOOLEAN, total_instcomp INT"
    reconciliation_df = reports.reconcile_pay_after_exclusions(
        make_df(spark, payroll_schema, [(1, 2020, 7, 1, 9)]),
        make_df(spark, teacher_schema, []),
    )
    assert collect_tuples(reconciliation_df) == [(1, 2020, 0, 9, 0, False)]


def test_unallocated_pay_fails_conservation_check(found):
    assert collect_tuples(found["teacher_pay_conservation"]) == [
        (1, 2020, 30_500, 30_000, False)
    ]


def test_dashboard_uses_most_common_title_and_breaks_ties_by_lowest_grade(found):
    columns = [
        "row_id",
        "title_of_class",
        "grade_level_of_class",
        "special_ed",
        "inex_viz_class",
        "a_wgtc",
    ]
    assert collect_tuples(found["classes_dashboard_extract"], *columns) == [
        (1, "art", 5, "Not Special Ed", 0, None),
        (2, "art", 5, "Not Special Ed", 0, None),
        (3, "Math", 5, "Not Special Ed", 1, 30_000),
        (4, "art", 5, "Special Ed", 0, None),
        (5, None, 5, "Not Special Ed", 1, None),
    ]


def test_conflicting_attributes_are_counted_and_fan_out_on_join(found):
    counts_by_entity = {
        entity: counts
        for _, entity, *counts in collect_tuples(found["class_entity_split"])
    }
    assert counts_by_entity == {
        "act": [2, 2, 0],
        "disability": [3, 3, 0],
        "enrolment": [4, 3, 1],
        "school": [2, 2, 0],
        "student": [2, 2, 0],
        "title_i": [2, 2, 0],
    }
    merged = collect_tuples(
        found["class_entity_remerge"], "row_id", "low_income", "copies"
    )
    assert merged == [
        (1, 0, 2),
        (1, 1, 2),
        (2, None, 1),
        (3, 0, 2),
        (3, 1, 2),
        (4, None, 1),
        (5, None, 1),
    ]


def test_transfer_student_home_school_is_school_with_most_seats(found):
    columns = ["school_type", "home_school", "home_school_name", "home_school_type"]
    assert collect_tuples(
        found["student_home_school"].filter("row_id = 5"), *columns
    ) == [(None, "100", "Alder", "Elementary")]


def test_finds_duplicate_seats_with_null_student_id(spark):
    rows = [
        make_class_row(1, None, 1, 71),
        make_class_row(2, 1, 1, 71),
        make_class_row(3, None, 1, 72),
        make_class_row(4, 1, 2, 71),
        make_class_row(5, None, 1, 71),
    ]
    duplicates = reports.find_duplicate_seats(make_df(spark, schemas.CLASS_FILE, rows))
    assert collect_tuples(duplicates) == [(1, 2020, "100", None, 1, 3, 1, 5)]


def test_only_class_sizes_outside_iqr_fences_are_outliers(spark):
    sizes = [1, 7, 10, 10, 11, 12, 12, 15, 16]
    rows = [
        make_class_row(100 * class_id + n, n, class_id, 71)
        for class_id, size in enumerate(sizes)
        for n in range(size)
    ]
    rows += [make_class_row(-1, 0, 7, 71), make_class_row(-2, None, 7, 71)]
    outliers = reports.find_class_size_outliers(
        make_df(spark, schemas.CLASS_FILE, rows)
    )
    assert collect_tuples(outliers, "students", "q1", "q3", "side") == [
        (1, 10, 12, "small"),
        (16, 10, 12, "large"),
    ]
