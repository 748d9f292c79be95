"""Class-level test growth and cost, and teacher experience by student income group."""

from __future__ import annotations

from pyspark.sql import DataFrame

from perpupil.operators.groups import aggregate, derive_columns
from perpupil.operators.statistics import exact_median
from perpupil.payroll.matching import TEACHER_YEAR_KEY
from perpupil.scratch import materialize

_CLASS_YEAR_KEY = ["district_id", "school_year", "class_id"]
_TEACHER_MEANS = {
    "mean_experience": "nonintern_yrs",
    "intern_share": "intern_flag",
    "mean_compensation": "total_instcomp",
}


def compute_class_growth_and_cost(student_spending: DataFrame) -> DataFrame:
    """Compute the mean and exact median growth in the class's subject, and the cost per seat, by class and year."""
    group_keys = [*_CLASS_YEAR_KEY, "subject_of_class"]
    scores = student_spending.withColumnRenamed("class_sgp", "value")
    histogram = materialize(
        aggregate(
            scores, [*group_keys, "value"], copies="count(*)", cost="sum(all_nocd)"
        ),
        "growth",
    )
    classes = aggregate(
        histogram,
        group_keys,
        seats="sum(copies)",
        scored_seats="sum(IF(value IS NULL, 0, copies))",
        growth="sum(value * copies)",
        cost="sum(cost)",
    )
    medians = exact_median(histogram.filter("value IS NOT NULL"), _CLASS_YEAR_KEY)
    return classes.join(medians, _CLASS_YEAR_KEY, "left").selectExpr(
        *group_keys,
        "seats",
        "scored_seats",
        "try_divide(growth, scored_seats) AS mean_growth",
        "median AS median_growth",
        "cost / seats AS cost_per_seat",
    )


def compute_experience_gap(paid_seats: DataFrame) -> DataFrame:
    """Compare the teachers of low-income and other students per year, by district and statewide (null district).

    Teachers are weighted by the student time they teach. Seats are pre-aggregated to at most two rows per teacher.
    """
    eligible_seats = paid_seats.filter(
        "inex_class = 1 AND teacher_id IS NOT NULL AND student_id IS NOT NULL"
    )
    teacher_loads = aggregate(
        derive_columns(eligible_seats, low_income="low_income <=> 1"),
        [*TEACHER_YEAR_KEY, *_TEACHER_MEANS.values(), "low_income"],
        seats="count(*)",
        wgt="sum(wgt)",
    )
    weighted_means = {
        alias: f"try_divide(sum(wgt * double({column})), sum(IF({column} IS NULL, 0, wgt)))"
        for alias, column in _TEACHER_MEANS.items()
    }
    return aggregate(
        derive_columns(teacher_loads, district_id="explode(array(district_id, NULL))"),
        ["district_id", "school_year", "low_income"],
        seats="sum(seats)",
        teachers="count(DISTINCT teacher_id)",
        unknown_seats="sum(IF(nonintern_yrs IS NULL, seats, 0))",
        **weighted_means,
    )
