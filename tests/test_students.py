"""Tests for student-level allocations, weights and labels against hand-calculated values on synthetic data."""

from __future__ import annotations

from pathlib import Path

import pytest
from perpupil.errors import InputError
from perpupil.plans import tables as published
from perpupil.plans.base import Options
from perpupil.plans.students import StudentPlan
from perpupil.sources.inputs import Inputs
from perpupil.sources.results import Results
from perpupil.students import assessments, checks, queries
from tests.support import make_df, collect_tuples, write_inputs
from tests.tiny_state import make_category, make_ledger_posting, make_class_row, tables


def test_field_list_sets_export_column_order_and_accepts_label_columns(spark, tmp_path):
    inputs = Inputs(spark, write_inputs(tmp_path, **tables()))
    results = Results(spark, str(tmp_path / "out"))
    (tmp_path / "class_fields.csv").write_text(
        "field\nL99\ngrade_band\nall_nocd\ngrade_level_string\nrow_id\n"
    )
    results.publish({published.CLASS_EXPORT: StudentPlan(inputs).export}, [1, 2])
    (export_file,) = Path(results.latest_folder(published.CLASS_EXPORT)).glob(
        "district=bbbb/*.txt"
    )
    assert (
        export_file.read_text()
        == "L99|grade_band|all_nocd|grade_level_string|row_id\n70.0|Elementary|70.0|5|4\n"
    )
    with pytest.raises(InputError, match="lacks the fields: colour"):
        results.publish(
            {
                published.CLASS_EXPORT: StudentPlan(
                    inputs, Options(class_fields=["colour"])
                ).export
            },
            [1],
        )


def test_district_overrides_replace_and_add_categories_for_that_district_only(
    spark, tmp_path
):
    input_tables = tables()
    input_tables["ledger"].append(make_ledger_posting(6, 890, 12, u_program="8888"))
    input_tables["account_chart"].append(
        {"row_no": 6, "sheet": "district_program", "district_id": 1, "code": 8888}
    )
    input_tables["account_chart"][-1]["subcode"] = "Z07"
    overrides = [
        make_category("L99", "Outdated"),
        make_category("L99", None, "special_ed", "in", "Y"),
        make_category("Z07", "Clubs"),
    ]
    input_tables["district_categories"] = [
        entry | {"row_no": n, "district_id": 1} for n, entry in enumerate(overrides)
    ]
    plan = StudentPlan(Inputs(spark, write_inputs(tmp_path, **input_tables)))

    spending = collect_tuples(
        plan.local_spending, "row_id", "local_amount", "total_expense_c"
    )
    assert spending == [(1, 3, 25_503), (2, 606, 26_906), (3, 3, 30_503), (4, 0, 70)]
    assert collect_tuples(plan.export.rows, "row_id", "L99", "Z07") == [
        (1, 0, 3),
        (2, 600, 6),
        (3, 0, 3),
        (4, 70, 0),
    ]
    assert (
        checks.check_rule_coverage(plan.matrix, plan.weights, plan.rulebook)
        .filter("subcode = 'Z07'")
        .isEmpty()
    )


def test_weight_rules_evaluate_services_and_grades_across_operators(spark, tmp_path):
    def make_service_row(student: int | None, service_type: str, **overrides) -> dict:
        school_fields = {"district_id": 1, "school_year": 2020, "school_number": 100}
        return {
            "student_id": student,
            "service": service_type,
            **school_fields,
            **overrides,
        }

    and_category = make_category("R07", None, "grade_level", "ge", "5")
    and_category["weight_rule"].append(
        {"alt": 1, "field": "bus_eligible", "op": "in", "args": ["1"]}
    )
    or_category = make_category("R08", None, "grade_level", "gt", "5")
    or_category["weight_rule"].append(
        {"alt": 2, "field": "bus_eligible", "op": "in", "args": ["1"]}
    )
    input_dir = write_inputs(
        tmp_path,
        class_file=[
            make_class_row(
                1,
                1,
                1,
                None,
                ss_id=11,
                core_code="01234567890",
                gpa=4.0,
                school_course_title="Jazz Band",
            ),
            make_class_row(2, 1, 2, 71, ss_id=11, gpa=4.0, school_course_title="band"),
            make_class_row(3, 2, 1, 71, grade_level=6),
            make_class_row(4, None, 1, 71, grade_level=None),
        ],
        student_services=[
            make_service_row(1, "bus", eligibility=0),
            make_service_row(1, "bus", eligibility=1),
            make_service_row(2, "meals", meal_count=80.0),
            make_service_row(None, "meals", meal_count=5.0),
        ],
        course_grades=[
            (11, 1, 2020, "1234567890", None, points)
            for points in (1.0, 1.0, 2.5, None)
        ],
        spending_categories=[
            make_category("R01", None, "school_course_title", "contains", "Band", ".*"),
            make_category("R02", None, "gpa_points", "lt", "2"),
            make_category("R03", None, "class_id", "filled"),
            make_category("R04", None, "class_id", "filled") | {"weight_by": "one"},
            make_category("R05", None, "class_id", "filled")
            | {"weight_by": "meal_count"},
            make_category("R06", None, "colour", "filled"),
            and_category,
            or_category,
        ],
    )
    enriched_rows = collect_tuples(
        queries.student_inputs(spark, input_dir),
        "row_id",
        "bus_eligible",
        "meal_count",
        "gpa_points",
    )
    assert enriched_rows == [
        (1, 1, None, 1.5),
        (2, 1, None, 4),
        (3, None, 80, None),
        (4, None, None, None),
    ]
    assert collect_tuples(
        queries.student_weight_rules(spark, input_dir),
        "subcode",
        "weighted_rows",
        "weight_total",
    ) == [
        ("R01", 1, 0.5),
        ("R02", 1, 0.5),
        ("R03", 3, 2),
        ("R04", 4, 4),
        ("R05", 1, 80),
        ("R07", 2, 1),
        ("R08", 3, 2),
    ]


def test_maps_assessment_results_and_demographic_flags_to_database_labels(
    spark, tmp_path
):
    rows = [
        make_class_row(
            1,
            1,
            1,
            1,
            subject="Science",
            lprof=2.5,
            lsgp=10.0,
            mean_l=3.0,
            lab_mean_l="Insufficient Data",
        ),
        make_class_row(
            2,
            2,
            1,
            1,
            subject="Art",
            lprof=3.5,
            sgp_mean=40.125,
            mean_l=3.0,
            lab_mean_l="Fine",
            migrant=1,
        ),
        make_class_row(
            3,
            3,
            1,
            1,
            subject="Language Arts",
            lprof=0.0,
            lsgp=10.0,
            mean_l=3.0,
            ell_status="y",
            migrant=0,
        ),
    ]
    input_dir = write_inputs(
        tmp_path,
        class_file=[row | {"homeless": code} for row, code in zip(rows, (0, 2, None))],
    )
    labelled_df = queries.proficiency_and_growth_labels(spark, input_dir)
    assert collect_tuples(
        labelled_df, "row_id", "lprof", "lprof_l", "mprof_l", "sgp", "mean_l"
    ) == [
        (1, 2, "Approaching Proficient", "No Score", None, None),
        (2, 4, "Highly Proficient", "No Score", 40.12, 3),
        (3, 0, None, "No Score", 10, None),
    ]
    recoded_df = queries.demographic_recodes(spark, input_dir)
    assert collect_tuples(
        recoded_df,
        "row_id",
        "ell_status",
        "migrant",
        "homeless",
        "homeless_yn",
        "title_i",
    ) == [
        (1, "Not ELL", None, "Not homeless", "Not Homeless", 0),
        (2, "Not ELL", "Migrant", "In a motel or hotel", "Homeless", 0),
        (3, "Not ELL", "Not Migrant", "Not Homeless", "Not Homeless", 0),
    ]


def test_reports_proficiency_level_only_when_its_sufficiency_flag_is_zero(spark):
    schema = "row_id INT, lis_suff INT, lprof DOUBLE, mis_suff INT, mprof DOUBLE"
    df = make_df(
        spark,
        schema,
        [(1, 0, 0.0, 1, 2.0), (2, 0, None, 1, 2.0), (3, None, 1.0, None, 2.0)],
    )
    literal_cols = [
        "1 AS district_id",
        "2020 AS school_year",
        "'High' AS school_type",
        "1 AS sis_suff",
        "1D AS sprof",
    ]
    assert collect_tuples(
        assessments.find_levels_with_insufficient_data(
            df.selectExpr("*", *literal_cols)
        ),
        "row_id",
    ) == [(1,)]
