"""Match teachers in the class file to employees in payroll.

The class file identifies teachers by state licence id, while payroll uses the district's employee
number. The licence register provides the names that link the two. Matching runs on distinct names and
joins to employees last, so employees who share a name add no matching cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from perpupil.operators.fuzzy import join_within_one_edit
from perpupil.operators.groups import (
    aggregate,
    derive_columns,
    lookup_join,
    union_by_name,
)
from perpupil.payroll.cleaning import EMPLOYEE_YEAR_KEY

TEACHER = ["district_id", "teacher_id"]
TEACHER_YEAR_KEY = ["district_id", "school_year", "teacher_id"]
NAME_PARTS = ["first_name", "middle_name", "last_name", "maiden_name"]
NAME_YEAR_KEY = ["district_id", "school_year", "payroll_name"]

# Name formats used by payroll systems, most reliable first. A format is skipped if any of its
# parts is null, or if it requires a maiden or middle name that is empty.
_FIRST = "first_name"
_MIDDLE = "middle_name"
_LAST = "last_name"
_MAIDEN = "nullif(maiden_name, '')"
_REAL_MIDDLE = "nullif(middle_name, '')"
NAME_FORMATS = [
    f"{_LAST} || ', ' || {_FIRST}",
    f"{_LAST} || ', ' || {_FIRST} || ' ' || {_MIDDLE}",
    f"{_LAST} || ', ' || {_FIRST} || ' ' || left({_MIDDLE}, 1)",
    f"{_MAIDEN} || ', ' || {_FIRST}",
    f"{_MAIDEN} || ', ' || {_FIRST} || ' ' || {_MIDDLE}",
    f"{_MAIDEN} || ', ' || {_FIRST} || ' ' || left({_MIDDLE}, 1)",
    f"{_LAST} || '-' || {_MAIDEN} || ', ' || {_FIRST}",
    f"{_MAIDEN} || '-' || {_LAST} || ', ' || {_FIRST}",
    f"{_FIRST} || ' ' || {_LAST}",
    f"{_FIRST} || ' ' || {_REAL_MIDDLE} || ' ' || {_LAST}",
    f"{_FIRST} || ' ' || left({_REAL_MIDDLE}, 1) || ' ' || {_LAST}",
    f"{_LAST} || ', ' || {_REAL_MIDDLE}",
    f"{_LAST} || ', ' || left({_FIRST}, 5)",
]

GIVEN_ID_PASS = 0


def build_teacher_roster(class_rows: DataFrame) -> DataFrame:
    """Return the distinct teachers, per district and year, with a class eligible for teacher pay."""
    return (
        class_rows.filter("inex_class = 1 AND teacher_id IS NOT NULL")
        .select(*TEACHER_YEAR_KEY)
        .distinct()
    )


def generate_name_variants(teachers: DataFrame, licences: DataFrame) -> DataFrame:
    """Generate every format of each name that a teacher has been licensed under in the district.

    Adds the name parts, ``record`` (distinguishes a teacher's licensed names), ``variant`` and ``name_text``.
    """
    teacher_licences = licences.withColumnRenamed("person_id", "teacher_id")
    licensed_names = aggregate(
        teacher_licences, [*TEACHER, *NAME_PARTS], record="min(school_year)"
    )
    variants = teachers.join(licensed_names, TEACHER).selectExpr(
        "*", f"posexplode(array({', '.join(NAME_FORMATS)})) AS (variant, name_text)"
    )
    return derive_columns(
        variants.filter("name_text IS NOT NULL"), variant="variant + 1"
    )


def find_name_hits(
    roster: DataFrame, licences: DataFrame, staff: DataFrame
) -> DataFrame:
    """Return the payroll names that match each rostered teacher in a year, with their ``match_pass``.

    Passes try the name formats in order, first exactly and then within an edit distance of one. Each
    licensed name keeps only the matches from its earliest successful pass. One join covers all exact
    passes and years, and a second covers all fuzzy passes for the names still unmatched. Each pair of
    names is compared once, regardless of how many years they have in common.
    """
    teachers = aggregate(roster, TEACHER, taught="collect_set(school_year)")
    named_staff = staff.filter(
        "district_id IS NOT NULL AND name IS NOT NULL"
    ).withColumnRenamed("name", "payroll_name")
    payroll_names = aggregate(
        named_staff, ["district_id", "payroll_name"], paid="collect_set(fiscal_year)"
    )

    variants = generate_name_variants(teachers, licences).selectExpr(
        *TEACHER, "record", "variant", "name_text AS payroll_name", "taught"
    )
    exact_hits = lookup_join(variants, payroll_names, ["district_id", "payroll_name"])
    matched_years = (
        f"flatten(collect_list(paid) OVER (PARTITION BY {', '.join(TEACHER)}, record))"
    )
    unmatched = exact_hits.selectExpr(
        *TEACHER,
        "record",
        "variant",
        "payroll_name AS name_text",
        f"array_except(taught, {matched_years}) AS taught",
    ).filter("size(taught) > 0")
    fuzzy_hits = join_within_one_edit(
        unmatched, payroll_names, ["district_id"], "name_text", "payroll_name"
    )

    hits = union_by_name(derive_columns(exact_hits, edits="0"), fuzzy_hits).selectExpr(
        *TEACHER,
        "record",
        "payroll_name",
        f"variant + {len(NAME_FORMATS)} * edits AS match_pass",
        "explode(array_intersect(taught, paid)) AS school_year",
    )
    first_pass = (
        f"min(match_pass) OVER (PARTITION BY {', '.join(TEACHER_YEAR_KEY)}, record)"
    )
    best_hits = derive_columns(
        hits.repartition(*TEACHER_YEAR_KEY), first_pass=first_pass
    ).filter("match_pass = first_pass")
    return aggregate(
        best_hits, [*TEACHER_YEAR_KEY, "payroll_name"], match_pass="min(match_pass)"
    )


def expand_hits_to_employees(hits: DataFrame, staff: DataFrame) -> DataFrame:
    """Join name hits to every employee with that name in the same year."""
    employees = staff.selectExpr(
        "district_id",
        "fiscal_year AS school_year",
        "name AS payroll_name",
        "employee_id",
    )
    matched = lookup_join(employees.distinct(), hits, NAME_YEAR_KEY, "inner")
    return matched.select(
        *TEACHER_YEAR_KEY, "employee_id", "match_pass", "payroll_name"
    )


def get_teachers_with_payroll_ids(staff: DataFrame) -> DataFrame:
    """Return teachers whose licence id is in the district's payroll in any year; they do not rely on name matching."""
    return (
        staff.filter("licence_id IS NOT NULL")
        .selectExpr("district_id", "licence_id AS teacher_id")
        .distinct()
    )


def select_best_hit_per_name(hits: DataFrame) -> DataFrame:
    """Select one teacher per payroll name and year, by earliest pass and then lowest teacher id."""
    return aggregate(
        hits, NAME_YEAR_KEY, best="min(struct(match_pass, teacher_id))"
    ).select(*NAME_YEAR_KEY, "best.*")


def propose_teachers(staff: DataFrame, hits: DataFrame) -> DataFrame:
    """Return every employee-year with its candidate teachers, or a null ``teacher_id`` if it has none.

    Name matches apply only to employees with a line that has no licence id that year, in which case
    they override the ids on the employee's other lines. Otherwise the ids provided in payroll are used.
    """
    missing_id = staff.filter("licence_id IS NULL").selectExpr(
        *EMPLOYEE_YEAR_KEY, "name AS payroll_name"
    )
    keyed_staff = derive_columns(
        lookup_join(staff, missing_id, EMPLOYEE_YEAR_KEY), school_year="fiscal_year"
    )
    return lookup_join(keyed_staff, hits, NAME_YEAR_KEY).selectExpr(
        *EMPLOYEE_YEAR_KEY,
        "name",
        "coalesce(teacher_id, licence_id) AS teacher_id",
        f"coalesce(match_pass, {GIVEN_ID_PASS}) AS match_pass",
    )


def get_name_matched_teachers(staff: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the teachers matched by name with their ``fiscal_year``, without fanning out to same-name employees."""
    missing_id = staff.filter("licence_id IS NULL").selectExpr(
        "district_id", "fiscal_year AS school_year", "name"
    )
    matched = lookup_join(
        hits,
        missing_id.withColumnRenamed("name", "payroll_name").distinct(),
        NAME_YEAR_KEY,
        "left_semi",
    )
    return matched.selectExpr(*TEACHER, "school_year AS fiscal_year")


def deduplicate_links(candidates: DataFrame) -> DataFrame:
    """Return one row per employee-year and candidate teacher, with the lowest ``match_pass``."""
    linked = candidates.filter("teacher_id IS NOT NULL")
    return aggregate(
        linked, [*EMPLOYEE_YEAR_KEY, "teacher_id"], match_pass="min(match_pass)"
    )


def identify_employees(
    lines: DataFrame, candidates: DataFrame, roster: DataFrame
) -> DataFrame:
    """Add the employee's ``name`` and best rostered ``teacher_id``, if any, to each pay line.

    Selecting a single teacher prevents duplicate matches from double-counting pay.
    """
    rostered_teachers = roster.selectExpr(
        "district_id", "school_year AS fiscal_year", "teacher_id", "true AS rostered"
    )
    employees = aggregate(
        candidates.join(
            rostered_teachers, ["district_id", "fiscal_year", "teacher_id"], "left"
        ),
        [*EMPLOYEE_YEAR_KEY, "name"],
        teacher_id="min(IF(rostered, struct(match_pass, teacher_id), NULL)).teacher_id",
    )
    return lookup_join(lines, employees, EMPLOYEE_YEAR_KEY)
