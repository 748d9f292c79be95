"""Tests for category rules, the transport split and depreciation, using hand-computed results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from perpupil.expenses.cascade import (
    RuleCascade,
    ReferenceTables,
    assign_teacher_pay_subcode,
)
from perpupil.expenses.depreciation import depreciate
from perpupil.expenses.matrix import split_transport
from perpupil.expenses.swap import split_purchases, swap_compensation
from perpupil.functions.accounts import IS_COMPENSATION, IS_PURCHASE
from perpupil.operators.groups import derive_columns
from perpupil.sources import schemas
from tests import tiny_state
from tests.support import make_df, collect_tuples
from tests.tiny_state import make_ledger_posting

MATRIX_SCHEMA = "district_id BIGINT, fiscal_year INT, u_location STRING, subcode STRING, total DECIMAL(18,2)"

CHART = [
    {"sheet": "program", "code": 100, "subcode": "F99"},
    {"sheet": "program", "code": 200, "subcode": "F03"},
    {"sheet": "program", "code": 1200, "subcode": "U01"},
    {"sheet": "program", "code": 1300, "subcode": "A99"},
    {"sheet": "program", "code": 1400, "subcode": "S01"},
    {"sheet": "program_update", "code": 1400, "subcode": "S03", "start_year": 2020},
    {"sheet": "program_update", "code": 1400, "subcode": "S02", "start_year": 2019},
    {"sheet": "program_update", "code": 1400, "subcode": None, "start_year": 2021},
    {"sheet": "object", "code": 890, "subcode": "Z99"},
    {"sheet": "district_program", "district_id": 1, "code": 9100, "subcode": "E02"},
    {"sheet": "district_program", "district_id": 1, "code": 200, "subcode": "E03"},
]
SITES = [
    (1, 1, "100", "Alder Elementary", "Elementary"),
    (2, 1, "5", "District Office", "District"),
    (3, 1, "20", "Old Barn", "District"),
    (4, 1, "020", "Transportation Yard", "District"),
    (5, 1, "30", "Little Alders", "Preschool"),
]

# Case name -> (object code, overrides to the default general-instruction posting, expected final subcode).
CASES = {
    "general supplies": (610, {}, "L99"),
    "supplies of a grade band, despite the district's own entry": (
        610,
        {"u_program": "0200"},
        "L02",
    ),
    "a district's own program": (890, {"u_program": "9100"}, "E02"),
    "before any update": (890, {"u_program": "1400", "fiscal_year": 2018}, "S01"),
    "the last listed update, not the latest": (890, {"u_program": "1400"}, "S02"),
    "an update that takes the category away": (
        890,
        {"u_program": "1400", "fiscal_year": 2021},
        "Z99",
    ),
    "activities range": (890, {"u_program": "3650"}, "E18"),
    "career course before the renumbering": (
        890,
        {"u_program": "6210", "fiscal_year": 2019},
        "C13",
    ),
    "career course after it": (890, {"u_program": "6210"}, "C12"),
    "career course without a default": (891, {"u_program": "6210"}, None),
    "executive's salary": (111, {"name": "CHIEF"}, "A99"),
    "executive's benefits on another program": (
        210,
        {"name": "CHIEF", "u_program": "1200"},
        "A99",
    ),
    "executive program without an executive": (210, {"u_program": "1300"}, "A08"),
    "purchase of administration": (610, {"u_program": "1300"}, "A09"),
    "principal's salary": (121, {"name": "HEAD"}, "Q99"),
    "principal's other work": (131, {"name": "HEAD", "u_program": "1200"}, "U01"),
    "cook's salary": (191, {"name": "COOK"}, "N01"),
    "cook's benefits": (210, {"name": "COOK"}, "N01"),
    "cook's apron": (610, {"name": "COOK"}, "N01"),
    "cook's work under another function": (
        210,
        {"name": "COOK", "u_function": 1100},
        "F99",
    ),
    "executive who also cooks": (191, {"name": "CHIEF"}, "A99"),
    "principal who also cooks": (191, {"name": "HEAD"}, "Q99"),
    "nameless bus staff without a function": (
        172,
        {"name": None, "u_function": None},
        "O99",
    ),
    "nameless caretaker, whose kind is listed first": (
        182,
        {"name": None, "u_function": None},
        "O99",
    ),
    "special education at the bus yard": (
        610,
        {"u_location": "020", "u_program": "1200"},
        "T11",
    ),
    "anything at a pre-school": (891, {"u_location": "030", "u_program": None}, "X99"),
    "upkeep at a school": (620, {}, "O99"),
    "upkeep at the head office": (620, {"u_location": "005"}, "O05"),
    "upkeep at an unknown site": (620, {"u_location": "5"}, None),
    "interest": (830, {"u_function": 4000}, "D99"),
    "community fund": (830, {"u_fund": 23}, "X99"),
    "teacher pay": (131, {"name": "TEACHER"}, "P99"),
}


@pytest.fixture(scope="module")
def categorised(spark):
    postings = [
        make_ledger_posting(n, object_code, 1, **{"name": case, **overrides})
        for n, (case, (object_code, overrides, _)) in enumerate(CASES.items())
    ]
    expenses_df = derive_columns(
        make_df(spark, schemas.LEDGER, postings),
        incourse="IF(name = 'TEACHER', 1, NULL)",
    )
    chart_df = make_df(
        spark,
        schemas.ACCOUNT_CHART,
        [{"row_no": n, **entry} for n, entry in enumerate(CHART)],
    )
    sites_df = make_df(spark, schemas.LOCATION_CROSSWALK, SITES)
    cascade = RuleCascade(
        expenses_df.filter(IS_PURCHASE),
        expenses_df.filter(IS_COMPENSATION),
        ReferenceTables.resolve(chart_df, sites_df),
    )
    return assign_teacher_pay_subcode(cascade.categorise(expenses_df))


def test_assigns_expected_subcode_to_each_case(categorised):
    subcodes = [
        subcode for _, subcode in collect_tuples(categorised, "ledger_id", "subcode")
    ]
    assert dict(zip(CASES, subcodes, strict=True)) == {
        case: expected for case, (*_, expected) in CASES.items()
    }


def test_filtering_on_final_subcode_keeps_query_plan_small(categorised, capsys):
    categorised.filter("subcode = 'L99'").explain()
    assert len(capsys.readouterr().out) < 100_000


def test_deduplicates_refund_present_in_ledger_and_payroll(spark):
    postings = [
        make_ledger_posting(1, 580, 5),
        make_ledger_posting(2, 580, 6),
        make_ledger_posting(3, 131, 7),
        make_ledger_posting(4, None, 8),
    ]
    ledger_df = make_df(spark, schemas.LEDGER, postings)
    pay_lines = [
        make_ledger_posting(1, 580, 5),
        make_ledger_posting(2, 580, 9),
        make_ledger_posting(3, 131, 7),
        make_ledger_posting(4, None, 8),
    ]
    payroll_df = derive_columns(
        make_df(spark, schemas.LEDGER, pay_lines), line_id="ledger_id", incourse="0"
    )
    merged_rows = collect_tuples(
        swap_compensation(split_purchases(ledger_df, payroll_df), payroll_df),
        "ledger_id",
        "line_id",
        "total",
    )
    assert merged_rows == [
        (1, 1, 5),
        (2, None, 6),
        (None, 2, 9),
        (None, 3, 7),
        (None, 4, 8),
    ]


def test_transport_split_rounds_half_even_and_skips_years_without_shares(spark):
    totals_df = make_df(
        spark,
        MATRIX_SCHEMA,
        [(1, year, None, "T01", Decimal("0.10")) for year in (2019, 2020, 2021)],
    )
    filings = [
        {
            "district_id": 1,
            "fiscal_year": 2019,
            "t08": Decimal("0.25"),
            "x99": Decimal("0.75"),
        },
        {"district_id": 1, "fiscal_year": 2020},
    ]
    split_df = split_transport(
        totals_df, make_df(spark, schemas.DISTRICT_FILINGS, filings)
    )
    split_rows = collect_tuples(split_df, "fiscal_year", "subcode", "total")
    assert [(year, subcode, str(total)) for year, subcode, total in split_rows] == [
        (2019, "T08", "0.02"),
        (2019, "X99", "0.08"),
        (2020, "T01", "0.10"),
        (2021, "T01", "0.10"),
    ]


def test_depreciation_is_allocated_by_capital_spending_and_sums_to_audited_amount(
    spark,
):
    spending_rows = [
        (2017, "100", "F99", 1),
        (2018, "100", "D50", 100),
        (2018, "200", "D50", 100),
        (2018, None, "D50", 100),
        (2018, "300", "D50", -5),
        (2019, "100", "D50", 50),
        (2020, "100", "F99", 1),
        (2021, "100", "F99", 1),
    ]
    audited_amounts = {2016: Decimal(9), 2017: Decimal(7), 2018: Decimal(100)}
    filings = [
        {"district_id": 1, "fiscal_year": year, "depreciation": amount}
        for year, amount in audited_amounts.items()
    ]
    depreciation_df = depreciate(
        make_df(
            spark,
            MATRIX_SCHEMA,
            [
                (1, year, location, subcode, Decimal(total))
                for year, location, subcode, total in spending_rows
            ],
        ),
        make_df(spark, schemas.DISTRICT_FILINGS, filings),
        make_df(spark, schemas.DISTRICTS, tiny_state.tables()["districts"]),
        useful_life=2,
    )
    assert collect_tuples(
        depreciation_df, "fiscal_year", "u_location", "basis", "total"
    ) == [
        (2017, "005", "audited", 7),
        (2018, "100", "audited", Decimal("33.33")),
        (2018, "200", "audited", Decimal("33.34")),
        (2018, None, "audited", Decimal("33.33")),
        (2019, "100", "straight_line", 75),
        (2019, "200", "straight_line", 50),
        (2019, None, "straight_line", 50),
        (2020, "100", "straight_line", 25),
    ]
