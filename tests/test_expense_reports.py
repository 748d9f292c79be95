"""Tests for expense adjustments and review reports, using a small synthetic district and hand-computed results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from perpupil.expenses import queries
from perpupil.expenses.depreciation import depreciate
from perpupil.sources import schemas
from tests.support import (
    make_df,
    run_queries_concurrently,
    collect_tuples,
    write_inputs,
)
from tests.tiny_state import make_category, make_ledger_posting, tables

FUND_CHECKS = [
    (21, "Student Activities Fund", -51.0, 30),
    (21, "Student Activity Fund", 60.0, None),
    (49, "School Food Services Fund", 50.0, 99),
    (10, "General Fund", 90.0, 99),
    (31, "Debt Services Fund", 70.0, 99),
]
DEBT = [("D99", 100), (None, 8)]


def _make_structs(field_names: str, rows: list[tuple]) -> list[dict]:
    """Build a struct dict per row, converting the last field (a monetary amount) to Decimal unless null or zero."""
    return [
        dict(zip(field_names.split(), (*row[:-1], row[-1] and Decimal(row[-1]))))
        for row in rows
    ]


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    input_tables = tables() | {"payroll": []}
    input_tables["ledger"] = [
        make_ledger_posting(1, 610, 1, fiscal_year=2019),
        make_ledger_posting(2, 830, 40, u_fund=31),
        make_ledger_posting(
            3, 610, 2, u_program="6100", u_location="300", org2="ANNEX"
        ),
        make_ledger_posting(4, 610, 4, u_program="5551"),
        make_ledger_posting(5, 610, 8, u_location="005", u_function=2600),
        make_ledger_posting(6, 610, 16, u_program="7777", description="Trip"),
        make_ledger_posting(7, 610, 32, u_program="7777", description="Trip"),
        make_ledger_posting(8, 610, -64, u_program="8888"),
        make_ledger_posting(9, 610, 128, u_program="0200"),
    ]
    input_tables["account_chart"] += [
        {
            "row_no": 6,
            "sheet": "program",
            "code": 5551,
            "subcode": "F99",
            "description": "Charter",
        },
        {"row_no": 7, "sheet": "program", "code": 200, "subcode": "A09"},
        {
            "row_no": 8,
            "sheet": "district_program",
            "district_id": 1,
            "code": 8888,
            "subcode": "Z03",
        },
        {
            "row_no": 9,
            "sheet": "district_program",
            "district_id": 1,
            "code": 100,
            "subcode": "E01",
            "in_expense": 1,
        },
        {"row_no": 10, "sheet": "fund", "code": 31, "description": "Debt"},
        input_tables["account_chart"][0]
        | {
            "row_no": 11,
            "sheet": "program_update",
            "description": "New",
            "start_year": 2020,
        },
        {"row_no": 12, "sheet": "program", "code": 6100, "subcode": "G99"},
    ]
    input_tables["spending_categories"].append(
        make_category("Z03", None) | {"expense_category": "Local"}
    )
    input_tables["district_filings"][0] |= {
        "fund_checks": _make_structs(
            "u_fund fund_name percent_diff difference", FUND_CHECKS
        ),
        "debt": _make_structs("subcode total", DEBT),
    }
    return run_queries_concurrently(
        spark,
        write_inputs(tmp_path_factory.mktemp("state"), **input_tables),
        queries.fund_imputation,
        queries.expense_lines,
        queries.spending_matrix_wide,
        queries.subcode_transition_audit,
        queries.new_locations_report,
        queries.district_chart_conflicts,
        queries.program_review_totals,
        queries.district_upkeep_review,
        queries.overhead_function_review,
        queries.new_codes_report,
        queries.duplicate_descriptions,
        queries.uncategorised_spending,
        queries.z_codes_in_use,
    )


def test_imputes_minor_funds_off_by_over_50_percent_and_debt_net_of_ledger(found):
    assert collect_tuples(
        found["fund_imputation"],
        "u_fund",
        "fund_desc",
        "u_location",
        "subcode",
        "total",
    ) == [
        (21, "Student Activities Fund", "005", "E18", 30),
        (21, "Student Activity Fund", "005", "E18", 0),
        (31, "Debt Service Fund", "005", "D99", 60),
        (31, "Debt Service Fund", "005", None, 8),
    ]


def test_expense_lines_include_adjustments_and_fill_missing_descriptions(found):
    lines_df = found["expense_lines"]
    adjustments = collect_tuples(
        lines_df.filter("ledger_id IS NULL"),
        "description",
        "u_program",
        "u_function",
        "u_object",
    )
    assert adjustments == [("CAFR ADJUSTMENT", "0000", 0, 0)] * 4
    assert collect_tuples(lines_df.filter("ledger_id <= 3"), "ledger_id", "p_desc") == [
        (1, "New"),
        (2, "New"),
        (3, None),
    ]


def test_wide_matrix_lists_all_district_categories_in_every_row(found):
    wide_rows = collect_tuples(
        found["spending_matrix_wide"], "fiscal_year", "u_location", "totals", "subcodes"
    )
    assert all(
        row[3] == ["A09", "C10", "D99", "E18", "L99", "O05", "Z03", "Z99"]
        for row in wide_rows
    )
    assert [row[:3] for row in wide_rows] == [
        (2019, "100", [0, 0, 0, 0, 1, 0, 0, 0]),
        (2020, "005", [0, 0, 60, 30, 0, 8, 0, 8]),
        (2020, "100", [128, 0, 40, 0, 4, 0, -64, 48]),
        (2020, "300", [0, 2, 0, 0, 0, 0, 0, 0]),
    ]


def test_transition_audit_totals_spending_by_default_and_final_subcode(found):
    transitions_df = found["subcode_transition_audit"].filter("fiscal_year = 2020")
    assert collect_tuples(
        transitions_df, "default_subcode", "final_subcode", "expense_rows", "total"
    ) == [
        ("A09", "A09", 1, 128),
        ("F99", "D99", 1, 40),
        ("F99", "L99", 1, 4),
        ("F99", "O05", 1, 8),
        ("G99", "C10", 1, 2),
        (None, "Z03", 1, -64),
        (None, None, 2, 48),
    ]


def test_reports_locations_and_codes_first_seen_in_latest_year(found):
    assert collect_tuples(found["new_locations_report"]) == [
        (1, "005", 2020, None),
        (1, "300", 2020, "ANNEX"),
    ]
    assert collect_tuples(
        found["new_codes_report"],
        "segment",
        "total_rank",
        "code",
        "rule_subcode",
        "total",
    ) == [
        ("function", 1, "2600", "O05", 8),
        ("object", 1, "830", "D99", 40),
        ("program", 1, "0200", "A09", 128),
        ("program", 2, "7777", None, 48),
        ("program", 3, "5551", "L99", 4),
        ("program", 4, "6100", "C10", 2),
        ("program", 5, "8888", "Z03", -64),
    ]


def test_chart_conflicts_include_program_spending(found):
    assert collect_tuples(found["district_chart_conflicts"]) == [
        (9, 1, "0100", "E01", "F99", 3, 49)
    ]


def test_review_reports_show_spending_as_of_their_cascade_step(found):
    programs = collect_tuples(found["program_review_totals"])
    assert programs == [
        (1, "career", "6100", None, "G99", 2),
        (1, "charter", "5551", "Charter", "L99", 4),
    ]
    assert collect_tuples(found["district_upkeep_review"]) == [
        (1, "005", "District Office", 8)
    ]
    assert collect_tuples(found["overhead_function_review"]) == [
        (1, "A09", "0200", 1000, None, 1, 128)
    ]


def test_duplicate_descriptions_include_funds_spelled_differently_in_filings(found):
    assert collect_tuples(
        found["duplicate_descriptions"], "segment", "code", "description"
    ) == [
        ("Fund", "21", "Student Activities Fund"),
        ("Fund", "21", "Student Activity Fund"),
        ("Fund", "31", "Debt"),
        ("Fund", "31", "Debt Service Fund"),
    ]


def test_uncategorised_spending_includes_adjustments(found):
    assert collect_tuples(found["uncategorised_spending"]) == [
        (1, "CAFR ADJUSTMENT", "0000", 0, 0, 1, 8),
        (1, "Trip", "7777", 1000, 610, 2, 48),
    ]


def test_z_codes_in_use_includes_district_category_with_negative_total(found):
    assert collect_tuples(found["z_codes_in_use"]) == [(1, "Z03", "Local", 1, -64)]


def test_depreciates_every_audited_year_since_first_expense(spark):
    schema = "district_id BIGINT, fiscal_year INT, u_location STRING, subcode STRING, total DECIMAL(18,2)"
    spending_rows = [
        (1, 2018, "100", "F99", 1),
        (1, 2020, "100", "D50", 1),
        (1, 2020, "200", "D50", 2),
    ]
    matrix_df = make_df(
        spark, schema, [(*row[:-1], Decimal(row[-1])) for row in spending_rows]
    )
    audited_years = (2017, 2019, 2020, 2021)
    filings = [
        {"district_id": 1, "fiscal_year": year, "depreciation": Decimal(100)}
        for year in audited_years
    ]
    districts_df = make_df(spark, schemas.DISTRICTS, tables()["districts"])
    depreciation_df = depreciate(
        matrix_df, make_df(spark, schemas.DISTRICT_FILINGS, filings), districts_df
    )
    assert collect_tuples(
        depreciation_df.selectExpr("fiscal_year", "u_location", "string(total)")
    ) == [
        (2019, "005", "100.00"),
        (2020, "100", "33.33"),
        (2020, "200", "66.67"),
        (2021, "100", "33.33"),
        (2021, "200", "66.67"),
    ]
