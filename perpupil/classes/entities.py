"""Normalize the wide class file into student, course and school tables.

The class file is denormalized and repeats these attributes on every row. Extracting them allows corrections
to be made in one place and exposes conflicting values.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from perpupil.functions.assessments import SUBJECT_TESTS
from perpupil.operators.groups import aggregate, attach, derive_columns, union_by_name
from perpupil.scratch import materialize
from perpupil.session import run_concurrently


@dataclass(frozen=True)
class Entity:
    """A key, the attributes it should determine within a district (``facts``), and other correctable columns (``further``)."""

    key: tuple[str, ...]
    facts: tuple[str, ...]
    further: tuple[str, ...] = ()

    @property
    def full_key(self) -> list[str]:
        """The key columns, prefixed with ``district_id``."""
        return ["district_id", *self.key]


_ENROLMENT_KEY = ("school_year", "school_number", "student_id")
_ENROLMENT_DETAILS = (
    "grade_level",
    "gpa",
    "gifted",
    "migrant",
    "mobile",
    "chronically_absent",
    "hs_completion_status",
    "total_membership",
    "attendance",
    "membership_days",
    "yic_membership_days",
)
_DISABILITY_DETAILS = ("disability_code_2", "disability_code_3", "environment_2")
_COURSE_DETAILS = (
    "school_course_title",
    "subject2",
    "ap",
    "ce",
    "ib",
    "dli",
    "institutional_setting",
    "term_student",
    "period_student",
)
_TEST_COLUMN_TEMPLATES = ("{}prof", "{}score", "{}sgp", "mean_{}", "lab_mean_{}")
_TEST_RESULT_COLUMNS = (
    *(
        template.format(test)
        for test in SUBJECT_TESTS
        for template in _TEST_COLUMN_TEMPLATES
    ),
    "sgp_mean",
)

ENTITIES = {
    "enrolment": Entity(
        _ENROLMENT_KEY,
        ("special_ed", "ell_status", "low_income", "homeless"),
        _ENROLMENT_DETAILS,
    ),
    "disability": Entity(
        _ENROLMENT_KEY, ("disability_code_1", "environment_1"), _DISABILITY_DETAILS
    ),
    "act": Entity(("school_year", "student_id"), ("act_composite",)),
    "ap": Entity((*_ENROLMENT_KEY, "core_code"), ("ap_test_score",)),
    "student": Entity(("student_id",), ("ss_id",), ("race_american_indian",)),
    "course": Entity(("core_code",), ("core_short_desc", "subject"), _COURSE_DETAILS),
    "school": Entity(("school_number",), ("school",)),
    "title_i": Entity(("school_year", "school_number"), ("title_i", "title_i_program")),
}
ENTITY_ATTRIBUTES = [
    attribute for entity in ENTITIES.values() for attribute in entity.facts
]

# Test results appear only on their course's rows, so they have no entity table and are corrected on those rows.
CORRECTABLE_ENTITIES = ENTITIES | {
    "test": Entity(("school_year", "student_id", "core_code"), (), _TEST_RESULT_COLUMNS)
}

# Consecutive joins on the same key would share a shuffle, which prevents splitting its skewed partitions.
_JOIN_ORDER = sorted(ENTITIES, key=lambda name: name == "disability")


def split_entities(seats: DataFrame) -> dict[str, DataFrame]:
    """Return a deduplicated table of keys and attributes for each entity, excluding rows with a null key column."""
    return {
        name: seats.dropna(subset=list(entity.key))
        .select(*entity.full_key, *entity.facts)
        .distinct()
        for name, entity in ENTITIES.items()
    }


def count_conflicts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct rows, distinct keys and keys with conflicting attributes, per district and entity."""
    version_counts = [
        aggregate(table, ENTITIES[name].full_key, versions="count(*)").selectExpr(
            "district_id", f"'{name}' AS entity", "versions"
        )
        for name, table in tables.items()
    ]
    return aggregate(
        union_by_name(*version_counts),
        ["district_id", "entity"],
        distinct_rows="sum(versions)",
        distinct_keys="count(*)",
        conflicting_keys="count_if(versions > 1)",
    )


def rejoin_entities(seats: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the entity tables back to ``seats``, producing one row per seat and combination of attribute versions.

    ``copies`` is each row's join fan-out. Rows already hold the right values for keys with a single version,
    so only conflicting keys are joined. These are materialized first so that Spark knows whether they are small
    enough to broadcast; otherwise each join gets its own shuffles, in which skewed keys can be split.
    """
    conflict_dfs = run_concurrently(
        seats.sparkSession,
        *(
            partial(_get_conflicting_versions, name, tables[name])
            for name in _JOIN_ORDER
        ),
    )
    joined = seats
    for name, conflict_df in zip(_JOIN_ORDER, conflict_dfs):
        joined = joined.join(conflict_df, ENTITIES[name].full_key, "left")
    attribute_exprs = {
        attribute: f"IF({name}_version IS NULL, {attribute}, {name}_version.{attribute})"
        for name, entity in ENTITIES.items()
        for attribute in entity.facts
    }
    fanout_expr = " * ".join(f"coalesce({name}_versions, 1)" for name in ENTITIES)
    return derive_columns(joined, **attribute_exprs, copies=fanout_expr).select(
        "row_id", *attribute_exprs, "copies"
    )


def _get_conflicting_versions(name: str, table: DataFrame) -> DataFrame:
    """Materialize all attribute versions for the entity's keys that have more than one."""
    key = ENTITIES[name].full_key
    attributes = ENTITIES[name].facts
    conflicts = attach(table, key, versions="count(*)").filter("versions > 1")
    version_structs = conflicts.selectExpr(
        *key,
        f"struct({', '.join(attributes)}) AS {name}_version",
        f"versions AS {name}_versions",
    )
    return materialize(version_structs, f"disputed-{name}")
