"""Class-level and student-year labels, denormalized onto each row for use as dashboard filters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from perpupil.classes.weights import CLASS_KEY, STUDENT_YEAR_KEY
from perpupil.functions.assessments import (
    INSUFFICIENT_DATA,
    NO_SCORE,
    PROFICIENT_LEVEL,
    SUBJECT_TESTS,
    select_by_subject,
    growth_score,
    valid_level,
)
from perpupil.functions.demographics import DEMOGRAPHIC_LABELS, any_row_matches
from perpupil.operators.groups import (
    BLOCK,
    aggregate,
    derive_columns,
    lookup_join,
    compute_modes,
)
from perpupil.sources.mappings import sites

HOME_SCHOOL_COLUMNS = [
    "school_type",
    "home_school",
    "home_school_name",
    "home_school_type",
]

# Labels computed as the mode of a source column within each class.
CLASS_MODE_COLUMNS = {
    "subject_of_class": "subject",
    "core_short_desc_of_class": "core_short_desc",
    "school_number_of_class": "school_number",
    "school_name_of_class": "school",
}
# Cast to string because dashboards treat numeric columns as measures and string columns as filters.
STRING_CAST_COLUMNS = {
    "school_year_string": "string(school_year)",
    "grade_level_string": "string(grade_level)",
}
LABEL_COLUMNS = [
    *CLASS_MODE_COLUMNS,
    "class_students",
    "class_tested",
    "class_proficient_share",
    "class_proficiency",
    "ap_result",
    "grade_band",
    "schools_attended",
    "advanced_courses",
    "student_proficiency",
    "student_growth",
    "act_result",
    "class_sgp",
    *STRING_CAST_COLUMNS,
]
# Input columns required by ``seat_labels``.
LABEL_SOURCE_COLUMNS = [
    "row_id",
    *STUDENT_YEAR_KEY,
    "class_id",
    *CLASS_MODE_COLUMNS.values(),
    "grade_level",
    "ap",
    "ce",
    "ib",
    "ap_test_score",
    "act_composite",
    "sgp_mean",
    *(f"{test}{suffix}" for test in SUBJECT_TESTS for suffix in ("prof", "sgp")),
]

# Test results are suppressed for classes with fewer tested students than this, to preserve anonymity.
MIN_TESTED_STUDENTS = 10
# Growth percentiles in this range count as typical.
TYPICAL_GROWTH_RANGE = (40, 60)
# Minimum passing scores for the ACT college entrance test and Advanced Placement tests.
ACT_BENCHMARK = 18
AP_PASSING_SCORE = 3


def with_home_school(seats: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add the home school (where the student has the most seats that year), its level, and the row's school level."""
    home_schools = select_home_schools(schools_attended(seats), crosswalk).drop("seats")
    return lookup_join(
        with_school_type(seats, crosswalk), home_schools, STUDENT_YEAR_KEY
    )


def schools_attended(seats: DataFrame) -> DataFrame:
    """Count ``seats`` and find the lowest row ID (``first_row``) per student-year, school number and school name."""
    return aggregate(
        seats,
        [*STUDENT_YEAR_KEY, "school_number", "school"],
        seats="count(*)",
        first_row="min(row_id)",
    )


def select_home_schools(seat_counts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return each student-year's home school, its name and level, and the total ``seats`` across all schools."""
    school_totals = aggregate(
        seat_counts,
        [*STUDENT_YEAR_KEY, "school_number"],
        standing="struct(-sum(seats), min(first_row))",
        school="min_by(school, first_row)",
        seats="sum(seats)",
    )
    home_schools = aggregate(
        school_totals,
        STUDENT_YEAR_KEY,
        home_school="min_by(school_number, standing)",
        home_school_name="min_by(school, standing)",
        seats="sum(seats)",
    )
    return _with_school_level(
        home_schools, crosswalk, "home_school", "home_school_type"
    )


def with_school_type(seats: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add the level of each row's school as ``school_type``."""
    return _with_school_level(seats, crosswalk, "school_number", "school_type")


def _with_school_level(
    df: DataFrame, crosswalk: DataFrame, school_column: str, level_column: str
) -> DataFrame:
    school_levels = sites(crosswalk, school_column).selectExpr(
        "district_id", school_column, f"site_level AS {level_column}"
    )
    return lookup_join(df, school_levels, ["district_id", school_column])


def build_dashboard_extract(paid_seats: DataFrame, seats: DataFrame) -> DataFrame:
    """Build the extract that analysts use to find invalid classes and teachers to exclude.

    ``paid_seats`` contains the same rows as ``seats``, with weights and teacher pay added.
    """
    class_modes = compute_modes(
        seats,
        CLASS_KEY,
        "row_id",
        title_of_class="school_course_title",
        grade_level_of_class="grade_level",
    )
    return lookup_join(paid_seats, class_modes, CLASS_KEY).selectExpr(
        "row_id",
        *STUDENT_YEAR_KEY,
        "class_id",
        "teacher_id",
        "teacher_name",
        "school_course_title",
        "title_of_class",
        "grade_level_of_class",
        *(
            f"{DEMOGRAPHIC_LABELS[flag]} AS {flag}"
            for flag in ("low_income", "special_ed", "ell_status")
        ),
        "inex_class",
        "inex_viz_class",
        "wgt",
        "a_wgtc",
        *{BLOCK} & {*paid_seats.columns},
    )


def build_dashboard_labels(seats: DataFrame) -> DataFrame:
    """Return one row per seat with its class and student-year labels, including test results for both.

    ``class_sgp`` is the seat's growth score in the subject of its class, regardless of the row's own subject.
    """
    return _labelled(seats, seats, _build_student_labels(seats)).select(
        "row_id", *STUDENT_YEAR_KEY, "class_id", *LABEL_COLUMNS
    )


def seat_labels(seats: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return each seat's row ID, district, school columns and labels, adding all student attributes in a single join."""
    student_labels = lookup_join(
        select_home_schools(schools_attended(seats), crosswalk),
        _build_student_labels(seats),
        STUDENT_YEAR_KEY,
    )
    labelled = _labelled(with_school_type(seats, crosswalk), seats, student_labels)
    return labelled.select(
        "row_id",
        "district_id",
        *HOME_SCHOOL_COLUMNS,
        *LABEL_COLUMNS,
        *{BLOCK} & {*seats.columns},
    )


def _labelled(df: DataFrame, seats: DataFrame, student_labels: DataFrame) -> DataFrame:
    class_labels = compute_modes(seats, CLASS_KEY, "row_id", **CLASS_MODE_COLUMNS).join(
        _aggregate_class_results(seats), CLASS_KEY, "left"
    )
    with_class_labels = derive_columns(
        lookup_join(df, class_labels, CLASS_KEY),
        class_sgp=growth_score("subject_of_class"),
    )
    ap_result_expr = _threshold_label("ap_test_score", AP_PASSING_SCORE, "Passed")
    return derive_columns(
        lookup_join(with_class_labels, student_labels, STUDENT_YEAR_KEY),
        ap_result=ap_result_expr,
        **STRING_CAST_COLUMNS,
    )


def _aggregate_class_results(seats: DataFrame) -> DataFrame:
    """Compute each class's student count, the number tested in its subject, and their proficiency rate."""
    level_expr = select_by_subject(
        {test: valid_level(f"{test}prof") for test in SUBJECT_TESTS}
    )
    students = aggregate(
        seats,
        [*CLASS_KEY, "student_id"],
        level=f"max(IF(student_id IS NULL, NULL, {level_expr}))",
    )
    results = aggregate(
        students,
        CLASS_KEY,
        class_students="count(student_id)",
        class_tested="count(level)",
        class_proficient_share=f"IF(count(level) >= {MIN_TESTED_STUDENTS}, avg(int(level >= {PROFICIENT_LEVEL})), NULL)",
    )
    return derive_columns(
        results,
        class_proficiency=f"""CASE
            WHEN class_proficient_share IS NULL THEN '{INSUFFICIENT_DATA}'
            WHEN class_proficient_share >= 0.5 THEN 'Mostly Proficient'
            ELSE 'Mostly Not Proficient'
        END""",
    )


def _build_student_labels(seats: DataFrame) -> DataFrame:
    """Build labels per student and year, excluding rows with a null ``student_id``."""
    max_levels = [f"max({valid_level(f'{test}prof')})" for test in SUBJECT_TESTS]
    low, high = TYPICAL_GROWTH_RANGE
    return aggregate(
        seats.filter("student_id IS NOT NULL"),
        STUDENT_YEAR_KEY,
        grade_band="""CASE
            WHEN max(grade_level) <= 6 THEN 'Elementary'
            WHEN max(grade_level) <= 8 THEN 'Middle'
            WHEN max(grade_level) > 8 THEN 'High'
        END""",
        schools_attended="IF(min(school_number) = max(school_number), 'One School', 'Several Schools')",
        advanced_courses=f"IF({any_row_matches('ap = 1 OR ce = 1 OR ib = 1')}, 'Advanced', 'Not Advanced')",
        student_proficiency=f"""CASE
            WHEN least({", ".join(max_levels)}) >= {PROFICIENT_LEVEL} THEN 'Proficient in All'
            WHEN greatest({", ".join(max_levels)}) >= {PROFICIENT_LEVEL} THEN 'Proficient in Some'
            WHEN greatest({", ".join(max_levels)}) < {PROFICIENT_LEVEL} THEN 'Proficient in None'
            ELSE '{NO_SCORE}'
        END""",
        student_growth=f"""CASE
            WHEN max(sgp_mean) < {low} THEN 'Low Growth'
            WHEN max(sgp_mean) <= {high} THEN 'Typical Growth'
            WHEN max(sgp_mean) > {high} THEN 'High Growth'
            ELSE '{NO_SCORE}'
        END""",
        act_result=_threshold_label(
            "max(act_composite)", ACT_BENCHMARK, "College Ready"
        ),
    )


def _threshold_label(score_expr: str, threshold: int, label: str) -> str:
    return f"IF({score_expr} IS NULL, '{NO_SCORE}', IF({score_expr} >= {threshold}, '{label}', 'Not {label}'))"
