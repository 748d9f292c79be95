"""Statewide analyses and models, each computed from the input tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perpupil.analysis import counts, peers, spending, suggestions, teaching
from perpupil.payroll.cleaning import merge_lines
from perpupil.plans.classes import ClassPlan
from perpupil.plans.students import StudentPlan
from perpupil.scratch import materialize, new_scratch_path
from perpupil.sources.inputs import Inputs

_STUDENT_NEED_COLUMNS = ["low_income", "special_ed", "ell_status"]


def school_spending_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spending per student by school and year from the raw payroll, ledger and class files.

    ``district_ratio`` compares the school with its district, and ``previous_per_student`` is the school's
    value for the previous year.
    """
    return spending.aggregate_by_school(_load_student_spending(spark, data_dir))


def student_group_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spending on low-income, special-education, English-learner and homeless students with other students.

    Returns one row per district, year and group, plus statewide rows with a null district.
    """
    return spending.aggregate_by_student_group(
        _load_student_spending(spark, data_dir, *_STUDENT_NEED_COLUMNS, "homeless")
    )


def spending_and_proficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statewide test proficiency by per-student spending band.

    Returns one row per year, test and ``band``. Band n covers spending from n * 2,500 up to (n + 1) * 2,500.
    """
    return spending.compute_proficiency_by_spending_band(
        _load_student_spending(spark, data_dir, *spending.PROFICIENCY_COLUMNS.values())
    )


def course_cost_per_seat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's cost per seat, by district and statewide.

    The cost includes teacher pay and the in-class spending categories.
    """
    return spending.aggregate_by_course(
        _load_student_spending(spark, data_dir, "core_code")
    )


def class_growth_and_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's cost per seat and test growth in its subject.

    Seats are scored in the most frequent subject of their class, so a miscoded row counts with the rest of the class.
    """
    return teaching.compute_class_growth_and_cost(
        StudentPlan(Inputs.open(spark, data_dir)).student_spending
    )


def teacher_experience_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare teacher experience and pay between low-income students and other students.

    Returns one row per district, year and group, plus statewide rows with a null district.
    """
    return teaching.compute_experience_gap(
        ClassPlan(Inputs.open(spark, data_dir)).paid_seats
    )


def student_spending_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of annual spending per student, by district and statewide.

    The percentiles are approximate, with a rank error of at most 0.05%. Statewide rows have a null district.
    """
    return spending.estimate_spending_percentiles(
        _load_student_spending(spark, data_dir)
    )


def growth_on_spending_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress test growth on spending per student, controlling for student needs.

    Fits one least-squares model per year. ``b_spending`` is the growth associated with 1,000 more per student.
    """
    return spending.fit_growth_model(
        _load_student_spending(spark, data_dir, *_STUDENT_NEED_COLUMNS, "sgp_mean")
    )


def distinct_people_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct students and teachers per school, district and state.

    People who move are counted once in each ``scope``, so counts are not additive across levels.
    """
    return counts.estimate_distinct_people(Inputs.open(spark, data_dir)["class_file"])


def frequent_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payees that account for at least 0.5% of a year's purchases statewide."""
    return counts.find_frequent_payees(Inputs.open(spark, data_dir)["ledger"])


def school_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each school-year to one of six clusters with similar student demographics.

    Spending comparisons are fairer within a ``peer_group`` than across the state. Cluster IDs are unordered.
    """
    return peers.assign_peer_groups(
        peers.build_school_profiles(Inputs.open(spark, data_dir)["class_file"])
    )


def subcode_suggestion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category from the text of each uncategorised purchase and each purchase in the latest year.

    ``label`` is the category from the chart of accounts, if any. In the latest year it can be used to measure
    the accuracy of ``suggested``.
    """
    inputs = Inputs.open(spark, data_dir)
    return suggestions.suggest_subcodes(
        inputs["ledger"],
        inputs["account_chart"],
        new_scratch_path(spark, "subcode-model"),
    )


def pay_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a pay type from the text of each unlabelled pay line and each pay line in the latest year."""
    inputs = Inputs.open(spark, data_dir)
    pay_lines = materialize(merge_lines(inputs["payroll"]), "lines")
    return suggestions.suggest_pay_types(pay_lines, inputs["account_chart"])


def _load_student_spending(
    spark: SparkSession, data_dir: str, *class_columns: str
) -> DataFrame:
    return StudentPlan(Inputs.open(spark, data_dir), carry=class_columns).spending
