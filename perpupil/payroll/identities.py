"""Identity resolution reports: the ID crosswalk, and missing or ambiguous matches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from perpupil.operators.fuzzy import join_within_edits
from perpupil.operators.graph import greedy_matching, connected_components
from perpupil.operators.groups import (
    aggregate,
    attach,
    derive_columns,
    lookup_join,
    flag_membership,
    union_by_name,
)
from perpupil.payroll.cleaning import (
    EMPLOYEE_KEY,
    EMPLOYEE_YEAR_KEY,
    get_payroll_year_range,
)
from perpupil.payroll.matching import (
    TEACHER,
    TEACHER_YEAR_KEY,
    get_teachers_with_payroll_ids,
    generate_name_variants,
)
from perpupil.scratch import materialize

TEACHER_EMPLOYEE_KEY = [*TEACHER, "employee_id"]

# Maximum edit distance for a candidate name, and the number of candidates listed for manual review.
MAX_CANDIDATE_EDITS = 3
CANDIDATES_PER_TEACHER = 3


def build_id_crosswalk(
    links: DataFrame, staff: DataFrame, roster: DataFrame, licences: DataFrame
) -> DataFrame:
    """Return every licence ID and employee ID pair linked in any year, with the name from each source."""
    primary_variants = generate_name_variants(
        roster.select(*TEACHER).distinct(), licences
    ).filter("variant = 1")
    licence_names = primary_variants.selectExpr(
        *TEACHER, "name_text AS licence_name"
    ).distinct()
    payroll_names = staff.selectExpr(*EMPLOYEE_KEY, "name AS payroll_name").distinct()
    pairs = links.select(*TEACHER_EMPLOYEE_KEY).distinct()
    crosswalk = pairs.join(licence_names, TEACHER, "left").join(
        payroll_names, EMPLOYEE_KEY, "left"
    )
    return crosswalk.select(*TEACHER_EMPLOYEE_KEY, "licence_name", "payroll_name")


def find_unmatched_teachers(
    links: DataFrame, roster: DataFrame, staff: DataFrame
) -> DataFrame:
    """Return rostered teachers with no match in years covered by payroll. ``is_new`` flags first-time cases."""
    linked = links.withColumnRenamed("fiscal_year", "school_year")
    teachers_to_match = roster.join(
        get_teachers_with_payroll_ids(staff), TEACHER, "left_anti"
    )
    unmatched = teachers_to_match.join(
        linked.select(*TEACHER_YEAR_KEY).distinct(), TEACHER_YEAR_KEY, "left_anti"
    )
    with_year_range = lookup_join(
        unmatched, get_payroll_year_range(staff), ["district_id"]
    )
    in_range = with_year_range.filter("school_year BETWEEN first_year AND last_year")
    is_unmatched_once = f"count(*) OVER (PARTITION BY {', '.join(TEACHER)}) = 1"
    return in_range.selectExpr(
        *TEACHER_YEAR_KEY, f"{is_unmatched_once} AND school_year = last_year AS is_new"
    )


def find_match_candidates(
    unmatched: DataFrame, proposals: DataFrame, licences: DataFrame
) -> DataFrame:
    """For each unmatched teacher-year, return the closest name matches among employees with no proposed teacher.

    ``distance`` is the minimum edit distance between the payroll name and any variant of the teacher's name, ignoring
    case and surrounding spaces. Only the first few employees sharing a name can rank, so the rest are pruned before the join.
    """
    year_key = ["district_id", "school_year"]
    employees = aggregate(
        proposals, [*EMPLOYEE_YEAR_KEY, "name"], links="count(teacher_id)"
    )
    unlinked_employees = employees.filter(
        "links = 0 AND name IS NOT NULL"
    ).withColumnRenamed("fiscal_year", "school_year")
    unlinked_employees = _top_candidates(
        derive_columns(unlinked_employees, text="upper(trim(name))"),
        [*year_key, "text"],
        "employee_id",
    )
    name_variants = generate_name_variants(unmatched, licences).selectExpr(
        *TEACHER_YEAR_KEY, "upper(trim(name_text)) AS spelling"
    )
    fuzzy_matches = join_within_edits(
        name_variants.distinct(),
        unlinked_employees,
        year_key,
        "spelling",
        "text",
        MAX_CANDIDATE_EDITS,
    )
    candidates = aggregate(
        fuzzy_matches, [*TEACHER_YEAR_KEY, "employee_id", "name"], distance="min(edits)"
    )
    return _top_candidates(
        candidates, TEACHER_YEAR_KEY, "distance, employee_id"
    ).withColumnRenamed("name", "payroll_name")


def _top_candidates(df: DataFrame, partition_by: list[str], order_by: str) -> DataFrame:
    ranked = derive_columns(
        df,
        candidate_rank=f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by})",
    )
    return ranked.filter(f"candidate_rank <= {CANDIDATES_PER_TEACHER}")


def find_duplicate_matches(matches: DataFrame) -> DataFrame:
    """Return pairs where a teacher matches multiple employees, or vice versa, across all years."""
    pairs = aggregate(
        matches,
        TEACHER_EMPLOYEE_KEY,
        first_year="min(school_year)",
        last_year="max(school_year)",
        best_pass="min(match_pass)",
    )
    with_counts = lookup_join(
        pairs, aggregate(pairs, TEACHER, employees_of_teacher="count(*)"), TEACHER
    )
    with_counts = lookup_join(
        with_counts,
        aggregate(pairs, EMPLOYEE_KEY, teachers_of_employee="count(*)"),
        EMPLOYEE_KEY,
    )
    return with_counts.filter(
        "employees_of_teacher > 1 OR teachers_of_employee > 1"
    ).select(
        *TEACHER_EMPLOYEE_KEY,
        "employees_of_teacher",
        "teachers_of_employee",
        "first_year",
        "last_year",
        "best_pass",
    )


def build_identity_groups(matches: DataFrame, staff: DataFrame) -> DataFrame:
    """Group name matches and payroll licence ID links into connected components, keyed by minimum teacher ID.

    Only teachers who share an employee enter the iterative algorithm, and these are rare in real data.
    """
    licence_links = staff.filter("licence_id IS NOT NULL").withColumnRenamed(
        "licence_id", "teacher_id"
    )
    links = materialize(
        union_by_name(
            matches.select(*TEACHER_EMPLOYEE_KEY),
            licence_links.select(*TEACHER_EMPLOYEE_KEY),
        ).distinct(),
        "ties",
    )
    teacher_edges = attach(
        links, EMPLOYEE_KEY, other="min(teacher_id)"
    ).withColumnRenamed("teacher_id", "node")
    components = connected_components(teacher_edges, ["district_id"]).withColumnRenamed(
        "node", "teacher_id"
    )
    grouped = links.join(components, TEACHER, "left").selectExpr(
        *TEACHER_EMPLOYEE_KEY, "coalesce(lowest, teacher_id) AS group_id"
    )
    return attach(
        grouped,
        ["district_id", "group_id"],
        teachers="count(DISTINCT teacher_id)",
        employees="count(DISTINCT employee_id)",
    )


def resolve_one_to_one(matches: DataFrame) -> DataFrame:
    """Flag the best matches as ``accepted``, using each teacher and employee at most once per year."""
    match_key = [*TEACHER_YEAR_KEY, "employee_id"]
    accepted = greedy_matching(
        matches,
        ["district_id", "school_year"],
        "teacher_id",
        "employee_id",
        "match_pass",
    )
    return flag_membership(
        matches.select(*match_key, "match_pass"), accepted, match_key, "accepted"
    )
