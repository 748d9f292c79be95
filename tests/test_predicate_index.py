"""Tests that the predicate index matches brute-force evaluation and that its cost does not grow with unrelated rules."""

from __future__ import annotations

import operator
import random
import re

import pytest

from perpupil.operators.groups import derive_columns
from perpupil.operators.predicate_index import PredicateIndex
from perpupil.plans.students import StudentPlan
from perpupil.sources.corrections import Corrections
from perpupil.sources.inputs import Inputs
from perpupil.sql_definitions import build_statement
from perpupil.students import allocation
from tests import tiny_state
from tests.support import (
    assert_same_rows,
    make_df,
    collect_dicts,
    run_sql,
    collect_tuples,
    write_inputs,
)

CLAUSES_SCHEMA = "district_id BIGINT, outcome INT, tests ARRAY<STRUCT<field: STRING, op: STRING, args: ARRAY<STRING>>>"
NUM_DISTRICTS = 20_000


def evaluate_condition(value, op: str, args: list[str | None]) -> bool:
    if value is None or op in ("null", "filled"):
        return (value is None) == (op == "null")
    text = str(value)
    non_null_args = [arg for arg in args if arg is not None]
    if op == "between":
        return bool(re.fullmatch("[0-9]+", text)) and int(args[0]) <= int(text) <= int(
            args[1]
        )
    if op in ("gt", "ge", "lt"):
        diff = (
            int(text) - float(args[0])
            if re.fullmatch("-?[0-9]+", text)
            else float("nan")
        )
        return {"gt": diff > 0, "ge": diff >= 0, "lt": diff < 0}[op]
    string_ops = {
        "in": str.__eq__,
        "prefix": str.startswith,
        "contains": str.__contains__,
    }
    return any(
        string_ops[op](text, arg) if op in string_ops else re.search(arg, text)
        for arg in non_null_args
    )


def make_condition_sql(field: str, op: str, *args: str, alt: str = "") -> str:
    args_sql = f"CAST(array({', '.join(args)}) AS ARRAY<STRING>)"
    return f"struct({alt and f'{alt} AS alt, '}'{field}' AS field, '{op}' AS op, {args_sql} AS args)"


def test_random_clauses_match_rows_that_satisfy_all_conditions(spark):
    rng = random.Random(3)
    texts = [None, "", "0", "07", "7", "70", "7é", "255", "256", "x7", "-7", "9" * 25]

    def make_random_condition() -> dict:
        op = rng.choice(
            [
                "in",
                "prefix",
                "between",
                "contains",
                "matches",
                "gt",
                "ge",
                "lt",
                "null",
                "filled",
            ]
        )
        bounds = [
            str(rng.choice([0, 6, 7, 8, 127, 128, 255, 256, 10**17])) for _ in range(2)
        ]
        args = (
            bounds
            if op in ("between", "gt", "ge", "lt")
            else rng.choices(texts, k=rng.randrange(4))
        )
        return {"field": rng.choice(["code", "number"]), "op": op, "args": args}

    clauses = [
        (
            rng.randrange(3),
            n,
            [make_random_condition() for _ in range(rng.randrange(4))],
        )
        for n in range(600)
    ]
    rows = [
        (n, n % 4, rng.choice(texts), rng.choice([None, -1, 0, 7, 8, 128, 256]))
        for n in range(400)
    ]
    index = PredicateIndex(make_df(spark, CLAUSES_SCHEMA, clauses), ["code", "number"])
    df = make_df(spark, "n INT, district_id BIGINT, code STRING, number INT", rows)

    def get_expected_matches(district_id: int, **values) -> list[int] | None:
        district_clauses = [
            (n, conditions)
            for clause_district_id, n, conditions in clauses
            if clause_district_id == district_id
        ]
        return [
            n
            for n, conditions in district_clauses
            if all(
                evaluate_condition(values[c["field"]], c["op"], c["args"])
                for c in conditions
            )
        ] or None

    expected = [
        (n, get_expected_matches(district_id, code=code, number=number))
        for n, district_id, code, number in rows
    ]
    assert (
        collect_tuples(
            index.attach(df, met="sort_array(collect_list(outcome))"), "n", "met"
        )
        == expected
    )


def test_candidate_count_is_bounded_with_many_range_and_prefix_clauses(spark):
    range_sql = make_condition_sql("code", "between", "10 * id", "10 * id + 9")
    prefix_sql = make_condition_sql("name", "prefix", "id || ':'")
    clauses_sql = f"explode(array(array({range_sql}, {make_condition_sql('name', 'filled')}), array({prefix_sql}))) AS tests"
    single_district_df = spark.range(30_000).selectExpr(
        "id", "id DIV 30000 AS district_id"
    )
    index = PredicateIndex(
        single_district_df.selectExpr("district_id", "id AS outcome", clauses_sql),
        ["code", "name"],
    )
    df = single_district_df.selectExpr(
        "*", "10 * id + 5 AS code", "id || ': paid' AS name"
    )
    assert index.candidates(index.with_profile(df)).count() <= 4 * 30_000
    assert (
        index.attach(df, met="collect_list(outcome)")
        .filter("met = array(id, id)")
        .count()
        == 30_000
    )


def test_candidate_count_is_bounded_with_many_substring_and_interval_clauses(spark):
    interval_sql = f"array({make_condition_sql('amount', 'ge', 'id / 4')}, {make_condition_sql('amount', 'lt', '(id + 1) / 4')})"
    substring_sql = make_condition_sql("name", "contains", "'vendor ' || id || ':'")
    single_district_df = spark.range(-15_000, 15_000).selectExpr(
        "id", "id DIV 30000 AS district_id"
    )
    clauses_sql = f"explode(array({interval_sql}, array({substring_sql}))) AS tests"
    index = PredicateIndex(
        single_district_df.selectExpr("district_id", "id AS outcome", clauses_sql),
        ["amount", "name"],
    )
    df = single_district_df.selectExpr(
        "*", "id / 4 AS amount", "'paid to vendor ' || id || ': books' AS name"
    )
    assert index.candidates(index.with_profile(df)).count() <= 5 * 30_000
    assert (
        index.attach(df, met="collect_list(outcome)")
        .filter("met = array(id, id)")
        .count()
        == 30_000
    )


def find_matching_clauses(
    spark, clauses: list[list[tuple]], values: list[str | None]
) -> list[list[int]]:
    """Return the indices of the matching clauses for each value. A clause is a list of (op, arg) conditions."""
    clause_rows = [
        (1, n, [{"field": "value", "op": op, "args": [arg]} for op, arg in conditions])
        for n, conditions in enumerate(clauses)
    ]
    df = make_df(
        spark,
        "district_id BIGINT, n INT, value STRING",
        [(1, *row) for row in enumerate(values)],
    )
    matched_df = PredicateIndex(
        make_df(spark, CLAUSES_SCHEMA, clause_rows), ["value"]
    ).attach(df, met="collect_list(outcome)")
    return [
        sorted(matches or []) for _, matches in collect_tuples(matched_df, "n", "met")
    ]


def test_bounds_are_exact_for_narrow_wide_and_empty_intervals(spark):
    bounds = [
        "-inf",
        "-1e308",
        "-2.5",
        "-1e-9",
        "0",
        "1e-9",
        "0.1",
        "0.3",
        "2",
        "4",
        "1e19",
        "1.1e19",
        "1e308",
        "inf",
    ]
    intervals = [
        (op, low, high) for op in ("gt", "ge") for low in bounds for high in bounds
    ]
    expected = [
        [
            n
            for n, (op, low, high) in enumerate(intervals)
            if getattr(operator, op)(x, float(low)) and x < float(high)
        ]
        for x in map(float, bounds)
    ]
    clauses = [[(op, low), ("lt", high)] for op, low, high in intervals]
    assert find_matching_clauses(spark, clauses, [*bounds, "NaN", "x", None]) == [
        *expected,
        [],
        [],
        [],
    ]


def test_contains_handles_newlines_long_texts_and_substrings_longer_than_index_keys(
    spark,
):
    common_prefix = "reimbursement of travel expenses for "
    substrings = [
        "",
        "a",
        "a\nb",
        "\N{SCHOOL}é",
        ".*",
        f"{common_prefix}coaches",
        f"{common_prefix}nurses",
    ]
    texts = [
        "",
        "a\nb",
        "x\N{SCHOOL}é.*",
        common_prefix,
        " ".join(map(str, range(20_000))) + f"{common_prefix}nurses",
    ]
    expected = [
        [n for n, substring in enumerate(substrings) if substring in text]
        for text in texts
    ]
    assert find_matching_clauses(
        spark, [[("contains", substring)] for substring in substrings], [*texts, None]
    ) == [*expected, []]


def test_corrections_plan_size_is_independent_of_district_count(spark):
    def check_corrections_and_get_plan_size(num_districts: int) -> int:
        range_sql = make_condition_sql("u_object", "between", "id", "id + 1")
        prefix_sql = make_condition_sql("u_location", "prefix", "hex(id)")
        rules_df = spark.range(num_districts).selectExpr(
            "id AS district_id",
            "'ledger_account' AS point",
            f"""inline(array(
                (1L, array({range_sql}), map('u_location', 'range')),
                (2L, array({prefix_sql}), map('u_location', 'prefix'))
            )) AS (row_no, tests, set_values)""",
        )
        df = spark.range(3 * num_districts).selectExpr(
            "id % 3 AS kind",
            "id DIV 3 AS district_id",
            "int(id DIV 3 + 1 + id % 3) AS u_object",
            "IF(id % 3 < 2, hex(id DIV 3) || '!', 'other') AS u_location",
        )
        corrected_df = Corrections(rules=rules_df).apply("ledger_account", df)
        counts = collect_tuples(corrected_df.groupBy("kind", "u_location").count())
        assert counts == [
            (0, "range", num_districts),
            (1, "prefix", num_districts),
            (2, "other", num_districts),
        ]
        return len(
            re.sub(
                r"\d+",
                "",
                corrected_df._jdf.queryExecution().optimizedPlan().toString(),
            )
        )

    assert check_corrections_and_get_plan_size(
        2
    ) == check_corrections_and_get_plan_size(NUM_DISTRICTS)


def test_allocation_scales_to_many_districts_with_custom_weight_rules(spark, tmp_path):
    """Each district is a copy of district 1 and allocates its supplies spending to one student's seats, selected by ID."""
    base_inputs = Inputs(spark, write_inputs(tmp_path, **tiny_state.tables()))
    district_ids_sql = f"explode(sequence(1L, {NUM_DISTRICTS}L))"
    seats_df = derive_columns(
        base_inputs["class_file"].filter("district_id = 1"),
        district_id=district_ids_sql,
    )
    postings_df = derive_columns(
        base_inputs["ledger"].filter("ledger_id = 2"), district_id=district_ids_sql
    )
    conditions = make_condition_sql(
        "student_id", "in", "10 * id + 1 + id % 2", alt="1"
    ), make_condition_sql("class_id", "lt", "id + 2", alt="1")
    district_categories_df = spark.range(1, NUM_DISTRICTS + 1).selectExpr(
        "id AS row_no",
        "id AS district_id",
        "'L99' AS subcode",
        "'Supplies' AS tc_name",
        "'N' AS course_subject",
        "'wgt' AS weight_by",
        f"array({', '.join(conditions)}) AS weight_rule",
    )
    scaled_inputs = base_inputs.with_tables(
        class_file=derive_columns(
            seats_df,
            row_id="10 * district_id + row_id",
            student_id="10 * district_id + student_id",
        ),
        ledger=derive_columns(postings_df, ledger_id="district_id"),
        district_categories=district_categories_df,
    )
    plan = StudentPlan(scaled_inputs)

    shares_df = plan.local_spending.selectExpr(
        "district_id % 2 AS odd", "row_id % 10 AS seat", "local_amount"
    )
    expected = [(0, 1, 300), (0, 2, 0), (0, 3, 300), (1, 1, 0), (1, 2, 600), (1, 3, 0)]
    assert collect_tuples(shares_df.groupBy(*shares_df.columns).count()) == [
        (*share, NUM_DISTRICTS // 2) for share in expected
    ]
    rate_arrays_df = allocation.build_rate_arrays(plan.rates, price="rate")
    assert collect_tuples(rate_arrays_df.selectExpr("max(size(price))")) == [(3,)]


def test_state_rules_give_same_weights_when_copied_to_district_rules(spark, rough):
    inputs = Inputs(spark, rough)
    district_categories_df = derive_columns(
        inputs["spending_categories"],
        row_no="1L",
        district_id=f"explode(array{inputs.district_ids[::2]})",
    )
    plan = StudentPlan(
        inputs.with_tables(
            district_categories=derive_columns(
                district_categories_df, district_id="bigint(district_id)"
            )
        )
    )
    weights_df = allocation.expand_rules_to_categories(
        plan.weights, plan.rulebook
    ).drop("rule")
    assert_same_rows(
        collect_dicts(weights_df),
        run_sql(rough, build_statement("student_weight_rules")),
    )
