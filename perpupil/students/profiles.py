"""Build statewide profiles with one row per student and year, covering spending, demographics and test results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from perpupil.classes.weights import SCHOOL_YEAR_KEY
from perpupil.functions.demographics import STUDENT_GROUPS, any_row_matches
from perpupil.operators.groups import BLOCK, aggregate, derive_columns

_NEED_COLUMNS = ["low_income", "special_ed", "ell"]
_TEST_RESULT_COLUMNS = ["lscore", "mscore", "sscore", "sgp_mean"]
# Class file columns used to build a profile.
SEAT_ATTRIBUTE_COLUMNS = [
    "grade_level",
    "low_income",
    "special_ed",
    "ell_status",
    *_TEST_RESULT_COLUMNS,
]
# Maps each profile amount column to the seat-level expression it sums.
_AMOUNT_EXPRS = {
    "teacher_pay": "coalesce(teacher_pay, 0D)",
    "total_expense": "total_expense_c",
    "total_with_capital": "all_cd",
}


def build_resource_profiles(spending: DataFrame, seats: DataFrame) -> DataFrame:
    """Aggregate seats by student and year across all districts, skipping null student IDs.

    Each student is assigned to the school where they have the most seats, with ties broken by the lowest ``row_id``.
    ``cumulative_expense`` is the student's running total across years.
    If both inputs are partitioned into blocks, the blocks must match, and only the student aggregates are shuffled.
    """
    join_keys = ["row_id", *{BLOCK} & {*spending.columns} & {*seats.columns}]
    attributes = seats.select(*join_keys, *SEAT_ATTRIBUTE_COLUMNS).hint("merge")
    amounts = spending.select(
        *join_keys,
        *SCHOOL_YEAR_KEY,
        "student_id",
        "teacher_pay",
        "total_expense_c",
        "all_cd",
    )
    enrolments = aggregate(
        amounts.filter("student_id IS NOT NULL").join(attributes, join_keys),
        ["student_id", *SCHOOL_YEAR_KEY],
        seats="count(*)",
        first_row="min(row_id)",
        **{need: any_row_matches(STUDENT_GROUPS[need]) for need in _NEED_COLUMNS},
        **{name: f"max({name})" for name in ("grade_level", *_TEST_RESULT_COLUMNS)},
        **{name: f"sum({expr})" for name, expr in _AMOUNT_EXPRS.items()},
    )
    student_years = aggregate(
        enrolments.repartition("student_id"),
        ["student_id", "school_year"],
        **{
            name: f"min_by({name}, struct(-seats, first_row))"
            for name in ("district_id", "school_number")
        },
        grade_level="max(grade_level)",
        seats="sum(seats)",
        **{name: f"max({name})" for name in (*_NEED_COLUMNS, *_TEST_RESULT_COLUMNS)},
        **{name: f"sum({name})" for name in _AMOUNT_EXPRS},
    )
    return derive_columns(
        student_years,
        cumulative_expense="sum(total_expense) OVER (PARTITION BY student_id ORDER BY school_year)",
    )
