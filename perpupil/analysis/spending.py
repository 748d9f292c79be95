"""Aggregate seat-level spending for comparison across schools, courses and student groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from perpupil.classes.weights import SCHOOL_YEAR_KEY, STUDENT_YEAR_KEY
from perpupil.functions.assessments import PROFICIENT_LEVEL, valid_level
from perpupil.functions.demographics import STUDENT_GROUPS, any_row_matches
from perpupil.operators.groups import aggregate, derive_columns
from perpupil.operators.statistics import fit_least_squares

SPENDING_BAND_WIDTH = 2_500
PROFICIENCY_COLUMNS = {"language": "lprof", "mathematics": "mprof", "science": "sprof"}
STUDENT_NEED_FEATURES = ["low_income", "special_ed", "ell"]
PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of approx_percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def aggregate_by_school(spending: DataFrame) -> DataFrame:
    """Compute spending per student by school, compared with the district and the school's previous year.

    A student who transferred is counted at each school, but only once in the district.
    """
    totals = _aggregate_with_subtotals(
        spending.filter("student_id IS NOT NULL"),
        SCHOOL_YEAR_KEY,
        "school_number",
        students="count(DISTINCT student_id)",
        total_expense="sum(total_expense_c)",
        teacher_pay="coalesce(sum(teacher_pay), 0D)",
    )
    district_per_student = "max(IF(school_number IS NULL, per_student, NULL)) OVER (PARTITION BY district_id, school_year)"
    school_window = "PARTITION BY district_id, school_number ORDER BY school_year"
    with_comparisons = derive_columns(
        derive_columns(totals, per_student="total_expense / students"),
        district_ratio=f"try_divide(per_student, {district_per_student})",
        previous_per_student=f"max(per_student) OVER ({school_window} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)",
    )
    return with_comparisons.filter("school_number IS NOT NULL")


def aggregate_by_course(spending: DataFrame) -> DataFrame:
    """Compute each course's cost per seat (teacher pay plus course expenses), by district and statewide."""
    courses = aggregate(
        spending,
        ["district_id", "school_year", "core_code"],
        classes="count(DISTINCT class_id)",
        seats="count(*)",
        teacher_pay="coalesce(sum(teacher_pay), 0D)",
        course_expense="sum(course_subject_expense)",
    )
    statewide_window = "OVER (PARTITION BY school_year, core_code)"
    return derive_columns(
        courses,
        cost_per_seat="(teacher_pay + course_expense) / seats",
        state_cost_per_seat=f"sum(teacher_pay + course_expense) {statewide_window} / sum(seats) {statewide_window}",
    )


def aggregate_by_student_group(spending: DataFrame) -> DataFrame:
    """Compute mean spending for each group's members and non-members, by district and statewide (null district)."""
    students = _aggregate_by_student_year(
        spending,
        **{
            group: any_row_matches(predicate)
            for group, predicate in STUDENT_GROUPS.items()
        },
    )
    memberships = students.unpivot(
        ["district_id", "school_year", "spent"],
        list(STUDENT_GROUPS),
        "student_group",
        "member",
    )
    return _aggregate_with_subtotals(
        memberships,
        ["district_id", "school_year", "student_group"],
        "district_id",
        members="count_if(member)",
        others="count_if(NOT member)",
        member_mean="avg(IF(member, spent, NULL))",
        other_mean="avg(IF(member, NULL, spent))",
    )


def compute_proficiency_by_spending_band(spending: DataFrame) -> DataFrame:
    """Count tested and proficient students per year, test and spending band."""
    students = _aggregate_by_student_year(
        spending,
        **{
            test: f"max({valid_level(column)})"
            for test, column in PROFICIENCY_COLUMNS.items()
        },
    )
    test_results = students.unpivot(
        ["school_year", "spent"], list(PROFICIENCY_COLUMNS), "test", "level"
    ).filter("level IS NOT NULL")
    return aggregate(
        derive_columns(test_results, band=f"floor(spent / {SPENDING_BAND_WIDTH})"),
        ["school_year", "test", "band"],
        tested="count(*)",
        proficient=f"count_if(level >= {PROFICIENT_LEVEL})",
        mean_spending="avg(spent)",
    )


def estimate_spending_percentiles(spending: DataFrame) -> DataFrame:
    """Estimate percentiles of annual spending per student, by district and statewide (null district)."""
    probabilities = ", ".join(map(str, PERCENTILES.values()))
    estimates = _aggregate_with_subtotals(
        _aggregate_by_student_year(spending),
        ["district_id", "school_year"],
        "district_id",
        students="count(*)",
        cuts=f"approx_percentile(spent, array({probabilities}), {PERCENTILE_ACCURACY})",
    )
    return derive_columns(
        estimates, **{name: f"cuts[{index}]" for index, name in enumerate(PERCENTILES)}
    ).drop("cuts")


def fit_growth_model(spending: DataFrame) -> DataFrame:
    """Fit a linear regression of test growth on spending (in thousands) and student needs for each year.

    The coefficients measure association, not causation.
    """
    need_exprs = {
        need: f"int({any_row_matches(STUDENT_GROUPS[need])})"
        for need in STUDENT_NEED_FEATURES
    }
    students = _aggregate_by_student_year(
        spending, growth="max(sgp_mean)", **need_exprs
    ).filter("growth IS NOT NULL")
    fit = fit_least_squares(
        derive_columns(students, spending="spent / 1000"),
        ["school_year"],
        "growth",
        ["spending", *STUDENT_NEED_FEATURES],
    )
    return fit.withColumnRenamed("observations", "students")


def _aggregate_by_student_year(spending: DataFrame, /, **agg_exprs: str) -> DataFrame:
    """Return one row per non-null student ID, district and year, with total spending in ``spent``."""
    return aggregate(
        spending.filter("student_id IS NOT NULL"),
        STUDENT_YEAR_KEY,
        spent="sum(total_expense_c)",
        **agg_exprs,
    )


def _aggregate_with_subtotals(
    df: DataFrame, keys: Sequence[str], rollup_key: str, /, **agg_exprs: str
) -> DataFrame:
    """Aggregate by ``keys`` and, in the same pass, add subtotals over ``rollup_key``, which is null on those rows."""
    grouping_sets = [list(keys), [key for key in keys if key != rollup_key]]
    return df.groupingSets(grouping_sets, *keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
