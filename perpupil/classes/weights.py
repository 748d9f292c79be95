"""Compute allocation weights: each seat's share of its class and of its student-year."""

from __future__ import annotations

from pyspark.sql import DataFrame

from perpupil.functions.money import ratio_or_zero
from perpupil.operators.groups import aggregate, derive_columns, lookup_join

CLASS_KEY = ["district_id", "class_id"]
SCHOOL_YEAR_KEY = ["district_id", "school_year", "school_number"]
STUDENT_YEAR_KEY = ["district_id", "school_year", "student_id"]
SEAT_ID_COLUMNS = ["row_id", *SCHOOL_YEAR_KEY, "student_id", "class_id"]
WEIGHT_COLUMNS = ["nstud_class", "no_stus", "wgt_wd", "wgt_std_c", "wgt", "wgt_attend"]
CLASS_TIME_COLUMNS = [
    "t_scale",
    "clength_student",
    "clength_class",
    "start_student",
    "end_student",
]
TIME_COLUMNS = [*CLASS_TIME_COLUMNS, "attendance", "total_membership"]

# Whether a class is eligible for teacher pay allocation, and whether it is visible on dashboards.
CLASS_FLAGS = ["inex_class", "inex_viz_class"]

PRESCHOOL_GRADE = -1


def filter_school_age(class_file: DataFrame) -> DataFrame:
    """Filter out pre-school rows, whose spending is not traced. Rows with a null grade are kept."""
    return class_file.filter(f"grade_level != {PRESCHOOL_GRADE} OR grade_level IS NULL")


def with_seat_weights(
    seats: DataFrame, student_attributes: DataFrame | None = None
) -> DataFrame:
    """Add the cost allocation weights. A weight that cannot be computed defaults to 0.

    * ``wgt_wd``: the fraction of the class the student was enrolled for, scaled by its intensity;
      ``nstud_class`` and ``no_stus`` are the class size as a row count and as the sum of these weights.
    * ``wgt_std_c``: the seat's share of its class; sums to 1 per class.
    * ``wgt``: the seat's share of the student-year; sums to the fraction of the year enrolled.
      If any seat has null times, none of that student's shares for the year can be computed.
    * ``wgt_attend``: ``wgt`` scaled by the student's attendance rate. Omitted if the time columns
      of ``seats`` were pruned to ``CLASS_TIME_COLUMNS``.

    ``student_attributes`` (one row per student-year) is added in the same join to avoid shuffling the seats again.
    """
    load_expr = "t_scale * clength_student"
    seats = derive_columns(seats, wgt_wd=ratio_or_zero(load_expr, "clength_class"))
    class_totals = aggregate(
        seats, CLASS_KEY, nstud_class="count(*)", no_stus="sum(wgt_wd)"
    )
    student_totals = aggregate(
        seats,
        STUDENT_YEAR_KEY,
        year_load=f"IF(bool_and({load_expr} + start_student + end_student IS NOT NULL), sum({load_expr}), NULL)",
        enrolled="max(end_student) - min(start_student)",
    )
    if student_attributes is not None:
        student_totals = lookup_join(
            student_totals, student_attributes, STUDENT_YEAR_KEY
        )
    weighted = derive_columns(
        lookup_join(
            lookup_join(seats, class_totals, CLASS_KEY),
            student_totals,
            STUDENT_YEAR_KEY,
        ),
        wgt_std_c=ratio_or_zero("wgt_wd", "no_stus"),
        wgt=f"coalesce(try_divide({load_expr}, year_load) * enrolled, 0D)",
    )
    if set(TIME_COLUMNS) <= set(seats.columns):
        weighted = derive_columns(
            weighted, wgt_attend=ratio_or_zero("wgt * attendance", "total_membership")
        )
    return weighted.drop("year_load", "enrolled")
