"""Tests that entity attribute repairs and corrections propagate to all matching class rows and their amounts."""

from __future__ import annotations

import pytest
from perpupil.classes import repair
from perpupil.classes.entities import CORRECTABLE_ENTITIES
from perpupil.errors import InputError
from perpupil.operators.groups import derive_columns
from perpupil.plans import tables
from perpupil.plans.classes import ClassPlan
from perpupil.sources import schemas
from perpupil.sources.corrections import CORRECTION_POINTS
from perpupil.sources.inputs import Inputs
from tests.support import make_df, collect_tuples, write_inputs
from tests.tiny_state import make_class_row

FIRST_STUDENT = {"school_year": "2020", "school_number": "100", "student_id": "1"}


def test_keeps_most_frequent_version_per_key_and_breaks_ties_by_first_row(spark):
    versions = [
        (1, "Y", 0),
        (1, "N", None),
        (1, "N", None),
        (1, "Y", 1),
        (2, "y", 1),
        (2, "Y", 1),
        (None, "?", 0),
    ]
    rows = [
        make_class_row(
            n, student_id, 1, 1, special_ed=special_ed, low_income=low_income
        )
        for n, (student_id, special_ed, low_income) in enumerate(versions)
    ]
    seats_df = make_df(
        spark,
        schemas.CLASS_FILE,
        [*rows, make_class_row(7, 1, 1, 1, district_id=2, special_ed="Y")],
    )
    resolved_df = repair.resolve_entity_conflicts(seats_df, "enrolment")
    assert collect_tuples(resolved_df, "district_id", "student_id", "versions") == [
        (1, 1, 3),
        (1, 2, 2),
        (2, 1, 1),
    ]

    def collect_repaired_values(entities_df) -> list[tuple]:
        changes = {"enrolment": repair.find_changed_keys("enrolment", entities_df)}
        attributes = ["special_ed", "low_income"]
        return [
            row[1:]
            for row in collect_tuples(
                repair.apply_entity_changes(seats_df, changes, attributes),
                "row_id",
                *attributes,
            )
        ]

    assert repair.find_changed_keys("enrolment", resolved_df).count() == 2
    assert collect_repaired_values(resolved_df) == [
        *[("N", None)] * 4,
        ("y", 1),
        ("y", 1),
        ("?", 0),
        ("Y", None),
    ]
    assert collect_repaired_values(
        derive_columns(resolved_df, low_income="int(district_id)")
    )[-3:] == [("y", 1), ("?", 0), ("Y", 2)]


def test_corrections_without_repair_update_only_listed_attributes_and_last_wins(
    spark, tmp_path
):
    rows = [
        make_class_row(1, 1, 1, 1, core_code="A", ell_status="N", lscore=1.0),
        make_class_row(2, 1, 2, 1, core_code="B", ell_status="Y", migrant=1),
        make_class_row(3, 1, 1, 1, core_code="A", district_id=2),
        make_class_row(4, None, 1, 1, core_code="A", migrant=1),
    ]
    corrections = [
        (2, 1, "enrolment", FIRST_STUDENT, {"low_income": "1"}),
        (1, 1, "enrolment", FIRST_STUDENT, {"low_income": "0", "migrant": None}),
        (
            3,
            1,
            "test",
            {"school_year": "2020", "student_id": "1", "core_code": "A"},
            {"lscore": "312.5"},
        ),
        (4, 1, "course", {"core_code": "A"}, {"ap": "1"}),
        (5, 1, "course", {"core_code": "unknown"}, {"ap": "0"}),
    ]
    seats_df = ClassPlan(
        Inputs(
            spark,
            write_inputs(tmp_path, class_file=rows, entity_corrections=corrections),
        )
    ).seats
    assert collect_tuples(
        seats_df, "row_id", "ell_status", "low_income", "migrant", "lscore", "ap"
    ) == [
        (1, "N", 1, None, 312.5, 1),
        (2, "Y", 1, None, None, None),
        (3, None, None, None, None, None),
        (4, None, None, 1, None, 1),
    ]


def test_all_class_file_columns_except_keys_are_correctable(spark):
    attributes = {
        attribute
        for entity in CORRECTABLE_ENTITIES.values()
        for attribute in (*entity.facts, *entity.further)
    }
    uncorrectable_columns = (
        set(make_df(spark, schemas.CLASS_FILE, []).columns)
        - attributes
        - CORRECTION_POINTS["class"].settable
    )
    assert uncorrectable_columns == {
        "row_id",
        "district_id",
        "school_year",
        "student_id",
    }


@pytest.mark.parametrize(
    ("entity", "key", "fact"),
    [
        ("pet", "student_id", "ss_id"),
        ("student", "student_id", "school"),
        ("student", "row_id", "ss_id"),
    ],
)
def test_unknown_entity_key_or_attribute_raises_input_error(spark, entity, key, fact):
    with pytest.raises(InputError, match=entity):
        repair.EntityCorrections(
            make_df(
                spark,
                schemas.ENTITY_CORRECTIONS,
                [(1, 1, entity, {key: "1"}, {fact: "1"})],
            )
        )
