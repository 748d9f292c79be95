"""Queries for the class stage, each computed from the input tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perpupil.classes import entities, labels, reports
from perpupil.classes.teacher_pay import PAY_SHARES
from perpupil.classes.weights import (
    CLASS_FLAGS,
    SEAT_ID_COLUMNS,
    STUDENT_YEAR_KEY,
    WEIGHT_COLUMNS,
    with_seat_weights,
)
from perpupil.payroll.matching import TEACHER_YEAR_KEY
from perpupil.payroll.pay import PAY_COLUMNS
from perpupil.plans import jobs, tables
from perpupil.plans.classes import ClassPlan
from perpupil.plans.payroll import PayrollPlan
from perpupil.sources.inputs import Inputs
from perpupil.sources.results import Results, Table


def class_adjustment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the two upstream payroll tables, run the class job and return seats with allocated teacher pay.

    One row per school-age seat. ``a_wgtc`` is the seat's share of the teacher's instructional compensation, split
    into pay (``w_wgtc``) and benefits (``b_wgtc``). ``a_wgta`` allocates the same amount by student time.
    """
    inputs = Inputs.open(spark, data_dir)
    results = Results.temporary(spark)
    payroll_plan = PayrollPlan(inputs)
    upstream_tables = {
        tables.FLAGGED_PAYROLL: payroll_plan.flagged,
        tables.TEACHER_PAY_PROFILE: lambda: payroll_plan.profile,
    }
    results.publish(upstream_tables, inputs.district_ids)
    jobs.CLASSES.run(inputs, results)
    return results.read(tables.CLASS_ROWS).select(
        *SEAT_ID_COLUMNS,
        "teacher_id",
        "teacher_name",
        *CLASS_FLAGS,
        "wgt",
        "wgt_std_c",
        *PAY_SHARES,
    )


def classes_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the class data quality dashboard extract, partitioned by district.

    One row per seat, with the most frequent title and grade of its class, so analysts can spot misclassified
    students or classes.
    """
    plan = _build_plan(spark, data_dir)
    results = Results.temporary(spark)
    results.publish({tables.CLASS_DASHBOARD: plan.dashboard}, plan.inputs.district_ids)
    return results.read(tables.CLASS_DASHBOARD)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school-age seat's weights as a share of its class and of its student-year.

    All cost allocation uses these weights. See :func:`perpupil.classes.weights.with_seat_weights` for the columns.
    """
    return with_seat_weights(_build_plan(spark, data_dir).seats).select(
        *SEAT_ID_COLUMNS, "teacher_id", *WEIGHT_COLUMNS
    )


def class_entity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the class file's student, course and school tables, and count keys with conflicting attributes.

    One row per district and entity. An example of a conflict is a student with two different test scores in the
    same year.
    """
    plan = _build_plan(spark, data_dir)
    results = Results.temporary(spark)
    entity_tables = {name: Table(f"entity_{name}") for name in entities.ENTITIES}
    entity_dfs = entities.split_entities(plan.seats)
    results.publish(
        {entity_tables[name]: df for name, df in entity_dfs.items()},
        plan.inputs.district_ids,
    )
    return entities.count_conflicts(
        {name: results.read(table) for name, table in entity_tables.items()}
    )


def class_entity_remerge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild class rows from the entity tables to show the join fan-out caused by conflicting attributes.

    A row appears once per combination of its attribute versions; ``copies`` holds that count.
    """
    seats = _build_plan(spark, data_dir).seats
    return entities.rejoin_entities(seats, entities.split_entities(seats))


def student_home_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seat with its student's home school for the year and the levels of both schools.

    The home school is where the student has the most seats, so transfer students can be reported under one school.
    """
    plan = _build_plan(spark, data_dir)
    labelled_seats = labels.with_home_school(
        plan.seats, plan.inputs["location_crosswalk"]
    )
    return labelled_seats.select(
        "row_id", *STUDENT_YEAR_KEY, "school_number", *labels.HOME_SCHOOL_COLUMNS
    )


def unmapped_home_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home schools and class schools that have no level in the location crosswalk.

    Each school is listed once per name variant, with seat and student counts, to help identify it.
    """
    plan = _build_plan(spark, data_dir)
    return reports.find_unmapped_home_schools(
        plan.seats, plan.inputs["location_crosswalk"]
    )


def class_and_test_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seat with the class, student and test result labels used as dashboard filters.

    Class labels are the most frequent subject, course and school, plus proficiency if enough students were tested.
    Student labels are the grade band and the proficiency, growth and college entrance outcomes.
    """
    return labels.build_dashboard_labels(_build_plan(spark, data_dir).seats)


def teacher_pay_after_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly teacher pay, with instructional pay set to zero for years on the exclusion list.

    Excluded teachers, such as counsellors, appear in the class file but do not actually teach those classes.
    """
    return _build_plan(spark, data_dir).teacher_pay.select(
        *TEACHER_YEAR_KEY, "excluded", "teacher_name", *PAY_COLUMNS
    )


def payroll_final_incourse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pay lines for the expense stage, flagged instructional only if the teacher has a pay-eligible class."""
    return _build_plan(spark, data_dir).final_payroll


def teacher_pay_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the teacher pay allocated to seats against the instructional payroll.

    One row per district and payroll year. Any difference is the pay of teachers whose seats all have zero weight.
    """
    return _build_plan(spark, data_dir).conservation


def duplicate_class_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seats that are duplicated in the class file.

    Every duplicate is allocated a share of costs, which overstates spending on the affected students.
    """
    return reports.find_duplicate_seats(Inputs.open(spark, data_dir)["class_file"])


def class_size_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classes that are unusually small or large for their subject, as candidates for correction."""
    return reports.find_class_size_outliers(_build_plan(spark, data_dir).seats)


def incourse_exclusion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile flagged payroll against teacher pay per district and year, after applying exclusions to both.

    ``excluded_total`` is the instructional pay removed by the exclusions.
    """
    return _build_plan(spark, data_dir).exclusion_check


def _build_plan(spark: SparkSession, data_dir: str) -> ClassPlan:
    return ClassPlan(Inputs.open(spark, data_dir))
