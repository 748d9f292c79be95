"""Enrich seats with student data from separate files: bus eligibility, meal counts and course grades."""

from __future__ import annotations

from pyspark.sql import DataFrame

from perpupil.blocks import replicate_to_blocks
from perpupil.classes.weights import SCHOOL_YEAR_KEY, STUDENT_YEAR_KEY
from perpupil.operators.groups import (
    BLOCK,
    aggregate,
    derive_columns,
    lookup_join,
    union_by_name,
)

SERVICE_COLUMNS = {
    "bus_eligible": "int",
    "meal_count": "double",
    "gpa_points": "double",
}
CORE_CODE_LENGTH = 11

_ENROLMENT_KEY = [*SCHOOL_YEAR_KEY, "student_id"]
_COURSE_GRADE_KEY = ["district_id", "school_year", "ss_id", "core_code", "teacher_id"]
_STUDENT_GRADE_KEY = ["ss_id", "district_id", "school_year"]

# The seat columns needed to look up a course grade.
COURSE_GRADE_COLUMNS = [*_COURSE_GRADE_KEY, "gpa"]


def with_services(
    seats: DataFrame, services: DataFrame, grades: DataFrame
) -> DataFrame:
    """Add ``bus_eligible``, ``meal_count`` and ``gpa_points`` to class rows.

    Both lookup tables are first aggregated to one row per join key, so duplicates never fan out the seats.
    """
    return with_course_grades(
        resolve_school_services(
            lookup_join(
                seats, aggregate_services_by_student_year(services), STUDENT_YEAR_KEY
            )
        ),
        grades,
    )


def aggregate_services_by_student_year(services: DataFrame) -> DataFrame:
    """Return one row per student-year, with a ``services`` map from school to bus eligibility and meal count."""
    enrolment_services = aggregate(
        _cast_school_number(services.dropna(subset=_ENROLMENT_KEY)),
        _ENROLMENT_KEY,
        bus_eligible="max(IF(service = 'bus', eligibility, NULL))",
        meal_count="max(IF(service = 'meals', meal_count, NULL))",
    )
    school_map_expr = "map_from_entries(collect_list(struct(school_number, struct(bus_eligible, meal_count))))"
    return aggregate(enrolment_services, STUDENT_YEAR_KEY, services=school_map_expr)


def resolve_school_services(seats: DataFrame) -> DataFrame:
    """Replace the ``services`` map with the ``bus_eligible`` and ``meal_count`` values for the seat's school."""
    service_exprs = {
        name: f"services[school_number].{name}"
        for name in ("bus_eligible", "meal_count")
    }
    return derive_columns(seats, **service_exprs).drop("services")


def with_course_grades(seats: DataFrame, grades: DataFrame) -> DataFrame:
    """Add ``gpa_points``, the student's average grade in the course, falling back to the overall ``gpa``.

    Course codes that lost their leading zero are padded. If the seats are partitioned into blocks, the grades are
    replicated to those blocks and averaged within each.
    """
    course_grades = _pad_core_codes(grades.filter("ss_id IS NOT NULL"))
    group_keys = _COURSE_GRADE_KEY
    if BLOCK in seats.columns:
        course_grades = replicate_to_blocks(
            course_grades, seats, group_keys, _STUDENT_GRADE_KEY
        )
        group_keys = [BLOCK, *group_keys]
    avg_grades = aggregate(course_grades, group_keys, gpa_points="avg(gpa_points)")
    return derive_columns(
        lookup_join(seats, avg_grades, _COURSE_GRADE_KEY),
        gpa_points="coalesce(gpa_points, gpa)",
    )


def count_record_matches(
    seats: DataFrame, services: DataFrame, grades: DataFrame
) -> DataFrame:
    """Count records, unmatched records, seats and matched seats per district, year and ``source``.

    Both sides are unioned and counted by key in one aggregation. There is no join, so duplicates cause no fan-out
    and rows with a null student id are partially aggregated before the shuffle.
    """
    service_records = _cast_school_number(
        services.filter("service IN ('bus', 'meals')")
    ).withColumnRenamed("service", "source")
    grade_records = derive_columns(_pad_core_codes(grades), source="'grades'")
    sources = ["bus", "meals", "grades"]

    def count_by_key(
        records: DataFrame, key: list[str], student_column: str
    ) -> DataFrame:
        combined_df = union_by_name(seats.select(*key), records.select(*key, "source"))
        count_exprs = {source: f"count_if(source = '{source}')" for source in sources}
        counts_df = aggregate(
            combined_df, key, seats="count_if(source IS NULL)", **count_exprs
        )
        return derive_columns(
            counts_df, matched=f"{student_column} IS NOT NULL AND seats > 0"
        )

    enrolment_counts = derive_columns(
        count_by_key(service_records, _ENROLMENT_KEY, "student_id"), own_seats="seats"
    )
    metric_structs = ", ".join(f"""struct(
            '{source}' AS source, sum({source}) AS records, sum(IF(matched, 0, {source})) AS unmatched_records,
            coalesce(sum(own_seats), 0) AS seats, sum(IF(matched AND {source} > 0, seats, 0)) AS matched_seats
        )""" for source in sources)
    key_counts = union_by_name(
        enrolment_counts, count_by_key(grade_records, _COURSE_GRADE_KEY, "ss_id")
    )
    district_year_key = ["district_id", "school_year"]
    return aggregate(
        key_counts, district_year_key, figures=f"array({metric_structs})"
    ).selectExpr(*district_year_key, "inline(figures)")


def _cast_school_number(services: DataFrame) -> DataFrame:
    return derive_columns(services, school_number="CAST(school_number AS STRING)")


def _pad_core_codes(grades: DataFrame) -> DataFrame:
    return derive_columns(
        grades,
        core_code=f"IF(length(core_code) = {CORE_CODE_LENGTH - 1}, '0' || core_code, core_code)",
    )
