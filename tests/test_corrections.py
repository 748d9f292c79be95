"""Tests for district corrections, in isolation and at each correction point in the jobs."""

from __future__ import annotations

import pytest
from perpupil.errors import InputError
from perpupil.operators.groups import derive_columns
from perpupil.plans.classes import ClassPlan
from perpupil.plans.payroll import PayrollPlan
from perpupil.plans.students import StudentPlan
from perpupil.sources import schemas
from perpupil.sources.corrections import CORRECTION_POINTS, Corrections
from perpupil.sources.inputs import Inputs
from tests import tiny_state
from tests.support import make_df, collect_tuples, write_inputs

ROWS_SCHEMA = "n INT, district_id BIGINT, u_object INT, u_location STRING"


def _make_corrections(spark, *entries: tuple) -> Corrections:
    numbered_rows = [(row_no, *entry) for row_no, entry in enumerate(entries)]
    return Corrections(make_df(spark, schemas.DISTRICT_CORRECTIONS, numbered_rows))


def test_last_matching_district_correction_wins_per_column(spark):
    corrections = _make_corrections(
        spark,
        (
            1,
            "ledger_account",
            {"u_object": "610"},
            {"u_location": "first", "u_object": "611"},
        ),
        (1, "ledger_account", {"u_location": None}, {"u_location": "second"}),
        (1, "ledger_account", {"u_object": "611"}, {"u_location": "not chained"}),
        (1, "ledger_account", {"u_object": "700"}, {"u_location": "overruled"}),
        (1, "ledger_account", {"u_object": "0700"}, {"u_location": None}),
        (3, "ledger_account", None, {"u_location": "everywhere"}),
        (2, "payroll_account", {}, {"u_location": "at another point"}),
    )
    rows = [
        (1, 1, 610, "a"),
        (2, 1, 610, None),
        (3, 1, 700, "c"),
        (4, 2, 610, "d"),
        (5, 3, None, "e"),
    ]
    assert collect_tuples(
        corrections.apply("ledger_account", make_df(spark, ROWS_SCHEMA, rows))
    ) == [
        (1, 1, 611, "first"),
        (2, 1, 611, "second"),
        (3, 1, 700, None),
        (4, 2, 610, "d"),
        (5, 3, None, "everywhere"),
    ]


@pytest.mark.parametrize(
    ("point", "tested", "target"),
    [
        ("nowhere", "subcode", "u_location"),
        ("pool", "subcode", "total"),
        ("pool", "colour", "u_location"),
    ],
)
def test_invalid_correction_raises_input_error(spark, point, tested, target):
    with pytest.raises(InputError, match="A correction cannot"):
        _make_corrections(spark, (1, point, {tested: "1"}, {target: "1"}))


def test_hook_runs_at_its_correction_point_after_table_corrections(spark):
    corrections_df = make_df(
        spark,
        schemas.DISTRICT_CORRECTIONS,
        [(1, 1, "ledger_account", {}, {"u_location": "yard"})],
    )
    corrections = Corrections(
        corrections_df,
        {
            "ledger_account": lambda df: derive_columns(
                df, u_location="upper(u_location)"
            )
        },
    )
    input_df = make_df(spark, ROWS_SCHEMA, [(1, 1, 610, "a")])
    assert collect_tuples(
        corrections.apply("ledger_account", input_df), "u_location"
    ) == [("YARD",)]
    assert corrections.apply("payroll_account", input_df) is input_df
    with pytest.raises(InputError, match="nowhere"):
        Corrections(hooks={"nowhere": lambda df: df})


def _rules(spark, *entries: tuple) -> Corrections:
    rows = [
        (
            row_no,
            district_id,
            "ledger_account",
            [dict(zip(("field", "op", "args"), condition)) for condition in conditions],
            values,
        )
        for row_no, (district_id, conditions, values) in enumerate(entries)
    ]
    return Corrections(rules=make_df(spark, schemas.DISTRICT_RULES, rows))


def test_applies_only_first_matching_district_rule(spark):
    rules = _rules(
        spark,
        (2, [("u_object", "filled", None)], {"u_location": "other district"}),
        (
            1,
            [("u_object", "prefix", ["61", "7"]), ("u_location", "null", None)],
            {"u_location": "prefix"},
        ),
        (1, [("u_location", "between", ["5", "10"])], {"u_object": "0"}),
        (1, [("u_location", "matches", [r"\d$|it's"])], {"u_location": None}),
        (1, [("u_object", "in", ["610"])], {"u_location": "listed"}),
    )
    rows = [
        (1, 1, 610, None),
        (2, 1, 610, "010"),
        (3, 1, 610, "+7"),
        (4, 1, 610, "IT'S"),
        (5, 1, None, "x"),
    ]
    rows.append((6, 2, 1, ""))
    assert collect_tuples(
        rules.apply("ledger_account", make_df(spark, ROWS_SCHEMA, rows)),
        "n",
        "u_object",
        "u_location",
    ) == [
        (1, 610, "prefix"),
        (2, 0, "010"),
        (3, 610, None),
        (4, 610, "listed"),
        (5, None, "x"),
        (6, 1, "other district"),
    ]


@pytest.mark.parametrize(
    "test",
    [
        ("colour", "in", ["1"]),
        ("u_object", "like", ["1"]),
        ("u_object", "between", ["1"]),
    ],
)
def test_invalid_rule_raises_input_error(spark, test):
    with pytest.raises(InputError, match="cannot test"):
        _rules(spark, (1, [test], {"u_location": "1"}))


def test_removing_false_matches_assigns_pay_to_both_teachers_with_same_name(
    spark, tmp_path
):
    input_tables = tiny_state.tables()
    input_tables["class_file"] += [
        tiny_state.make_class_row(teacher_id, 1, teacher_id, teacher_id)
        for teacher_id in (73, 74, 75)
    ]
    input_tables["licences"] += [
        tiny_state.make_licence_record(teacher_id, "JO", "DOE")
        for teacher_id in (73, 74, 75)
    ]
    input_tables["payroll"] += [
        tiny_state.make_pay_line(5, "a", "Doe, Jo", 131, 100),
        tiny_state.make_pay_line(6, "b", "Doe, Jo", 131, 200),
    ]
    false_matches = [
        {"employee_id": "a", "teacher_id": "74"},
        {"employee_id": "b", "teacher_id": "73"},
        {"teacher_id": "75"},
    ]
    input_tables["district_corrections"] = [
        (n, 1, "match", pair, {"teacher_id": None})
        for n, pair in enumerate(false_matches)
    ]
    plan = PayrollPlan(Inputs(spark, write_inputs(tmp_path, **input_tables)))

    pay_lines = collect_tuples(
        plan.flagged.filter("line_id > 4"), "employee_id", "teacher_id", "incourse"
    )
    assert pay_lines == [("a", 73, 1), ("b", 74, 1)]
    assert collect_tuples(plan.crosswalk, "employee_id", "teacher_id") == [
        ("01", 71),
        ("02", 72),
        ("a", 73),
        ("b", 74),
    ]
    assert plan.duplicates.isEmpty()
    assert collect_tuples(plan.unmatched, "teacher_id") == [(75,)]


def test_allocates_pay_to_class_with_corrected_teacher_id(spark, tmp_path):
    input_tables = tiny_state.tables()
    input_tables["class_file"][2]["teacher_id"] = None
    input_tables["district_corrections"] = [
        (1, 1, "class", {"class_id": "2"}, {"teacher_id": "72"})
    ]
    seats_df = ClassPlan(
        Inputs(spark, write_inputs(tmp_path, **input_tables))
    ).paid_seats
    assert collect_tuples(
        seats_df.filter("row_id = 3"), "teacher_id", "a_wgtc", "inex_viz_class"
    ) == [(72, 30_000, 1)]


def test_plans_call_every_hook_with_all_correction_point_columns(spark, tmp_path):
    called_points = set()

    def make_hook(point: str):
        def check_columns(df):
            called_points.add(point)
            assert CORRECTION_POINTS[point].settable | CORRECTION_POINTS[
                point
            ].testable <= set(df.columns)
            return df

        return check_columns

    def recategorise_by_total(df):
        return derive_columns(
            df,
            subcode="IF(total = 600 AND program2 IS NULL AND incourse IS NULL, 'U01', subcode)",
        )

    hooks = {point: make_hook(point) for point in CORRECTION_POINTS}
    hooks["default_category"] = lambda df: recategorise_by_total(
        make_hook("default_category")(df)
    )
    plan = StudentPlan(
        Inputs(spark, write_inputs(tmp_path, **tiny_state.tables()), hooks=hooks),
        detailed=True,
    )
    assert collect_tuples(plan.pools.filter("subcode = 'U01'"), "scope", "money") == [
        ("district", 900),
        ("school", 600),
    ]
    assert plan.expenses.export.rows.count() == 8
    assert called_points == CORRECTION_POINTS.keys()
