"""Tests for seat weights and dashboard labels, with hand-computed expected values."""

from __future__ import annotations

import pytest

from perpupil.classes.labels import MIN_TESTED_STUDENTS, build_dashboard_labels
from perpupil.classes.weights import filter_school_age, with_seat_weights
from perpupil.sources import schemas
from tests.support import make_df, collect_dicts, collect_tuples
from tests.tiny_state import make_class_row


def test_weights_are_shares_of_class_and_enrolled_time(spark):
    seats = [
        make_class_row(1, 1, 1, None, attendance=90.0, total_membership=180.0),
        make_class_row(
            2, 1, 2, None, t_scale=3.0, attendance=90.0, total_membership=0.0
        ),
        make_class_row(
            3, 2, 1, None, clength_student=0.25, start_student=0.75, grade_level=None
        ),
        make_class_row(4, 3, 2, None),
        make_class_row(5, 3, 3, None, t_scale=None),
        make_class_row(6, 4, 1, None, grade_level=-1),
    ]
    weighted_df = with_seat_weights(
        filter_school_age(make_df(spark, schemas.CLASS_FILE, seats))
    )
    assert collect_tuples(
        weighted_df, "row_id", "nstud_class", "wgt_std_c", "wgt", "wgt_attend"
    ) == [
        (1, 2, 0.8, 0.25, 0.125),
        (2, 2, 0.75, 0.75, 0),
        (3, 2, 0.2, 0.25, 0),
        (4, 2, 0.25, 0, 0),
        (5, 1, 0, 0, 0),
    ]


@pytest.fixture(scope="module")
def labels(spark) -> dict[int, dict]:
    algebra = {"subject": "Mathematics", "core_short_desc": "Algebra"}
    seats = [
        make_class_row(n, n, 1, None, **algebra, mprof=3.0 if n < 7 else 2.5)
        for n in range(MIN_TESTED_STUDENTS)
    ]
    seats += [
        make_class_row(20, 0, 1, None, **algebra, mprof=3.0),
        make_class_row(21, None, 1, None, **algebra, mprof=1.0),
        make_class_row(
            22, 30, 1, None, subject="Misfiled", grade_level=None, mprof=0.0
        ),
        make_class_row(
            23,
            0,
            2,
            None,
            subject="Science",
            sprof=2.0,
            school_number="200",
            sgp_mean=61.0,
            ap=1,
            ap_test_score=2.0,
        ),
    ]
    return {
        row["row_id"]: row
        for row in collect_dicts(
            build_dashboard_labels(make_df(spark, schemas.CLASS_FILE, seats))
        )
    }


def test_class_results_count_distinct_non_null_students(labels):
    expected = {
        "subject_of_class": "Mathematics",
        "class_students": 11,
        "class_tested": 10,
        "class_proficient_share": 0.7,
    }
    assert len(labels) == 14
    assert expected.items() <= labels[22].items()


def test_small_class_results_are_suppressed(labels):
    assert (labels[23]["class_proficient_share"], labels[23]["class_proficiency"]) == (
        None,
        "Insufficient Data",
    )


def test_student_labels_aggregate_all_rows_in_school_year(labels):
    expected = {
        "grade_band": "Elementary",
        "schools_attended": "Several Schools",
        "advanced_courses": "Advanced",
        "student_proficiency": "Proficient in Some",
        "student_growth": "High Growth",
        "act_result": "No Score",
    }
    assert expected.items() <= labels[0].items()
    assert (labels[0]["ap_result"], labels[23]["ap_result"]) == (
        "No Score",
        "Not Passed",
    )
    assert (labels[22]["student_proficiency"], labels[21]["student_proficiency"]) == (
        "No Score",
        None,
    )
