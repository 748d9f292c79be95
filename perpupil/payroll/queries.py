"""Queries for the payroll stage, each computed from the input tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perpupil.payroll import cleaning, identities, matching, pay
from perpupil.plans import jobs, tables
from perpupil.plans.base import Options
from perpupil.plans.payroll import PayrollPlan
from perpupil.scratch import materialize
from perpupil.sources.inputs import Inputs
from perpupil.sources.results import Results


def payroll_job_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the payroll job using the licence ids in payroll, and return the flagged pay lines it wrote.

    One row per aggregated pay line. A line has at most one ``teacher_id``, so duplicate matches never
    double-count pay. ``incourse`` is 1 on a teacher's instructional pay and benefits.
    """
    return _run_job(Inputs.open(spark, data_dir), Options(use_licence_ids=True))


def payroll_job_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the payroll job matching all teachers by name, and return the flagged pay lines it wrote.

    Use this when payroll licence ids are missing or unreliable. Lines that differ only by licence id are merged.
    """
    return _run_job(Inputs.open(spark, data_dir), Options(use_licence_ids=False))


def payroll_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pay lines aggregated to account level, with parsed account codes and one name per employee.

    Source data has one line per pay date; downstream steps use one per employee, year, account and
    description. The codes are null where the account number has an unrecognised format.
    """
    return cleaning.clean_payroll(Inputs.open(spark, data_dir)["payroll"])


def teacher_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rostered teacher's licensed names in the thirteen formats that payroll may use.

    One row per teacher, year, licensed name and ``variant`` for which all required name parts are present.
    """
    inputs = Inputs.open(spark, data_dir)
    variants = matching.generate_name_variants(
        matching.build_teacher_roster(inputs["class_file"]), inputs["licences"]
    )
    return variants.select(
        *matching.TEACHER_YEAR_KEY, *matching.NAME_PARTS, "variant", "name_text"
    )


def teacher_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees whose name matches a teacher's, exactly or within an edit distance of one.

    One row per teacher, year and employee. ``match_pass`` is the variant that matched, plus 13 for a fuzzy
    match, so lower values mean higher confidence.
    """
    return _build_plan(spark, data_dir).matches


def employee_teacher_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate teachers for each employee and year, from name matches and provided licence ids.

    ``match_pass`` is 0 for an id provided in payroll. An employee may have zero, one or several links.
    """
    return _build_plan(spark, data_dir).links


def teacher_pay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rostered teacher's annual pay and benefits by type, with their licence attributes.

    ``total_instcomp`` is the amount that the class stage allocates to the teacher's students. Pay is null for
    teachers not found in payroll.
    """
    return _build_plan(spark, data_dir).profile


def teacher_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the crosswalk between licence ids and employee numbers by district, and return it.

    Downstream consumers can use it to join district payroll to state records without rerunning name matching.
    """
    plan = _build_plan(spark, data_dir)
    result_store = Results.temporary(spark)
    result_store.publish(
        {tables.TEACHER_ID_CROSSWALK: plan.crosswalk}, plan.inputs.district_ids
    )
    return result_store.read(tables.TEACHER_ID_CROSSWALK)


def noninstructional_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teachers' pay lines, with benefits reclassified where none of the year's pay was instructional.

    For example, the benefits of a teacher who only coached that year should not be allocated to classes.
    ``salary_share`` is the instructional fraction of the teacher's pay.
    """
    lines = pay.reclassify_benefits(
        _build_plan(spark, data_dir).flagged.filter("teacher_id IS NOT NULL")
    )
    return lines.select(
        "line_id",
        *pay.PAID_TEACHER_YEAR_KEY,
        "amount",
        "salary_share",
        "pay_type",
        "incourse",
    )


def duplicate_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name matches that link a teacher to multiple employees, or an employee to multiple teachers.

    One row per pair across all years, to be reviewed manually and resolved with a correction.
    """
    return identities.find_duplicate_matches(_build_plan(spark, data_dir).matches)


def unmatched_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rostered teachers not found in payroll, whose students would be allocated no teacher pay.

    ``is_new`` flags teachers who are unmatched only in the latest year and so have not been reviewed yet.
    """
    return _build_plan(spark, data_dir).unmatched


def teacher_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group matched teachers and employee numbers into connected components, so that each is reviewed once.

    One row per teacher-employee link. ``group_id`` is the lowest teacher id in the group.
    """
    plan = _build_plan(spark, data_dir)
    groups = identities.build_identity_groups(plan.matches, plan.staff)
    return groups.select(
        *identities.TEACHER_EMPLOYEE_KEY, "group_id", "teachers", "employees"
    )


def one_to_one_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all name matches, flagging those kept when each teacher and employee may match only once per year.

    Matches are ``accepted`` greedily, highest confidence first. A rejected match does not block any other.
    """
    return identities.resolve_one_to_one(
        materialize(_build_plan(spark, data_dir).matches, "matches")
    )


def manual_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three unlinked employees with the closest names to each unmatched teacher, for manual review.

    Names more than three edits away from all of the teacher's name variants are excluded.
    """
    return _build_plan(spark, data_dir).manual_candidates


def _build_plan(spark: SparkSession, data_dir: str) -> PayrollPlan:
    return PayrollPlan(Inputs.open(spark, data_dir))


def _run_job(inputs: Inputs, options: Options) -> DataFrame:
    result_store = Results.temporary(inputs.spark)
    jobs.PAYROLL.run(inputs, result_store, options)
    return result_store.read(tables.FLAGGED_PAYROLL)
