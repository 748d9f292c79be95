"""Queries for the student stage, each computed from the input tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perpupil.classes import labels
from perpupil.classes.weights import SCHOOL_YEAR_KEY, SEAT_ID_COLUMNS, STUDENT_YEAR_KEY
from perpupil.expenses import codebook as codes
from perpupil.functions.demographics import DEMOGRAPHIC_LABELS
from perpupil.operators.groups import aggregate, derive_columns, union_by_name
from perpupil.plans import jobs, tables
from perpupil.plans.students import StudentPlan
from perpupil.session import run_concurrently
from perpupil.sources.delimited import read_export_lines
from perpupil.sources.inputs import Inputs
from perpupil.sources.results import Results
from perpupil.students import allocation, assessments, checks, services


def student_allocation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the class rows and the matrix, run the student job on them and return the spending per seat.

    ``total_expense_c`` is the seat's teacher pay plus its reported categories; ``all_cd`` is the same with capital
    outlay instead of depreciation. ``total_expense_s`` is the student's yearly total; ``teacher_pay_c``
    and ``total_wgt`` are class totals.
    """
    return _run_job_and_read_spending(spark, data_dir).select(
        *SEAT_ID_COLUMNS, *allocation.SPENDING_COLUMNS
    )


def labelled_class_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that the class job adds to each seat, as written to the student job's spending table.

    A label ending in ``_of_class`` is the mode over the class's rows. ``all_nocd`` is the seat's
    total excluding capital outlay.
    """
    return _run_job_and_read_spending(spark, data_dir).select(
        "row_id",
        *STUDENT_YEAR_KEY,
        "class_id",
        *labels.CLASS_MODE_COLUMNS,
        "home_school",
        "home_school_name",
        "home_school_type",
        "all_nocd",
        *labels.STRING_CAST_COLUMNS,
    )


def student_resource_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per student and year, statewide: enrolment, needs, test results and spending.

    ``cumulative_expense`` is the student's running total across years and districts.
    """
    plan = _build_plan(spark, data_dir)
    store = Results.temporary(spark)
    store.publish({tables.STUDENT_PROFILES: plan.profiles}, plan.inputs.district_ids)
    return store.read(tables.STUDENT_PROFILES)


def student_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the statewide database's class files, read them back and return control totals per category.

    The files have one line per seat and one column per category, with the same schema for all districts.
    """
    plan = _build_plan(spark, data_dir)
    store = Results.temporary(spark)
    store.publish({tables.CLASS_EXPORT: plan.export}, plan.inputs.district_ids)
    lines = read_export_lines(
        spark, plan.export.schema, store.latest_folder(tables.CLASS_EXPORT)
    )
    return checks.compute_control_totals(
        lines, plan.export.fields, list(plan.money_columns), plan.inputs["districts"]
    )


def student_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class row with the student's bus eligibility, meal count and course mark.

    Some category rules reference these columns. Duplicates in their source files never fan out a class row.
    """
    inputs = Inputs.open(spark, data_dir)
    enriched = services.with_services(
        inputs["class_file"], inputs["student_services"], inputs["course_grades"]
    )
    return enriched.select("row_id", *STUDENT_YEAR_KEY, *services.SERVICE_COLUMNS)


def student_record_match_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched bus, meal and grade records, and matched seats, by district and year.

    A file delivered with the wrong type of student ID matches almost nothing, leaving the related spending unallocated.
    """
    plan = _build_plan(spark, data_dir)
    return services.count_record_matches(
        plan.classes.seats,
        plan.inputs["student_services"],
        plan.inputs["course_grades"],
    )


def student_weight_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of matching seats and their total weight per school and category."""
    plan = _build_plan(spark, data_dir)
    weights = allocation.expand_rules_to_categories(plan.weights, plan.rulebook)
    return weights.select(*SCHOOL_YEAR_KEY, "subcode", "weighted_rows", "weight_total")


def school_money_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seat's share of the expenses booked at its school: total, meals and supplies.

    Expenses with no matching seat at the school stay unallocated; they do not roll up to the district.
    """
    measures = _build_share_measures(
        "school",
        school_amount=None,
        school_meals=codes.MEALS,
        school_supplies=codes.SUPPLIES,
    )
    return (
        _build_plan(spark, data_dir)
        .allocate(**measures)
        .select("row_id", *SCHOOL_YEAR_KEY, "student_id", *measures)
    )


def district_money_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seat's share of the expenses booked outside schools: total, transport and special education.

    These expenses are allocated across all matching seats in the district.
    """
    measures = _build_share_measures(
        "district",
        district_amount=None,
        district_transport=codes.TRANSPORT,
        district_special_ed=codes.SPECIAL_ED,
    )
    return (
        _build_plan(spark, data_dir)
        .allocate(**measures)
        .select("row_id", *SCHOOL_YEAR_KEY, "student_id", *measures)
    )


def student_parent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly spending per student in the broad reporting categories used to compare districts.

    One row per student, year and reporting category, with 0 where nothing was allocated. Teacher pay is not
    included.
    """
    return _build_plan(spark, data_dir).parent_categories


def proficiency_and_growth_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seat's proficiency levels and labels, subject growth score, and class means with sufficient data."""
    labelled = assessments.label_test_results(
        _build_plan(spark, data_dir).classes.seats
    )
    proficiency_columns = [*assessments.LEVEL_COLUMNS, *assessments.LABEL_COLUMNS]
    return labelled.select(
        "row_id", *proficiency_columns, "sgp", *assessments.MEAN_COLUMNS
    )


def spread_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seat with all of the student's test results for the year.

    The source has results only on the tested subject's rows, so a dashboard filtered to another class would
    otherwise miss them.
    """
    return assessments.propagate_test_results(
        assessments.label_test_results(_build_plan(spark, data_dir).classes.seats)
    )


def demographic_recodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode each seat's demographic flags to the labels used in the published database."""
    return derive_columns(
        _build_plan(spark, data_dir).classes.seats, **DEMOGRAPHIC_LABELS
    ).select("row_id", *DEMOGRAPHIC_LABELS)


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories with spending but no allocation rule, or a rule but no spending.

    Spending without a rule stays unallocated. Only the district's range of years with seats is checked.
    """
    plan = _build_plan(spark, data_dir)
    return checks.check_rule_coverage(
        plan.expenses.matrix, plan.classes.seats, plan.rulebook
    )


def explainer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories with spending whose public explanation is missing or incomplete."""
    return _build_plan(spark, data_dir).explainer_gaps


def unallocated_money_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return school and district expenses that were not allocated to any student.

    One row per pool whose rule matches no seat with a nonzero weight, such as bus expenses with no riders.
    """
    plan = _build_plan(spark, data_dir)
    return checks.find_unallocated_money(plan.pools, plan.weights)


def category_spread_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum, mean and median amount per student by school and category, to detect skewed allocations.

    All of the school's students are included, with 0 for those without an allocation. The median is exact.
    """
    plan = _build_plan(spark, data_dir)
    weight_stats, pools = run_concurrently(
        spark, lambda: plan.weight_spread, lambda: plan.pools
    )
    return checks.compute_category_distribution(weight_stats, pools)


def grand_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each district's spending matrix with its student allocations, with and without capital outlay."""
    return _build_plan(spark, data_dir).grand_totals


def _build_plan(spark: SparkSession, data_dir: str) -> StudentPlan:
    return StudentPlan(Inputs.open(spark, data_dir))


def _run_job_and_read_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Results.temporary(spark)
    jobs.run_student_job_standalone(Inputs.open(spark, data_dir), store)
    return store.read(tables.STUDENT_SPENDING)


def _build_share_measures(scope: str, /, **subcodes: str | None) -> dict[str, str]:
    """Build measures over the pools in ``scope``, each selecting one subcode, or all subcodes if given ``None``."""
    scoped_rate = f"IF(scope = '{scope}', rate, 0)"
    return {
        name: f"IF(subcode = '{code}', {scoped_rate}, 0)" if code else scoped_rate
        for name, code in subcodes.items()
    }
