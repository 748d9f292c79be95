"""Tests for teacher-to-payroll matching and payroll ingestion. All names are fictional."""

from __future__ import annotations

from decimal import Decimal

import pytest

from perpupil.errors import InputError
from perpupil.payroll import intake
from perpupil.plans.base import Options
from perpupil.plans.payroll import PayrollPlan
from perpupil.sources import schemas
from perpupil.sources.inputs import Inputs
from perpupil.sources.results import Results
from tests import tiny_state
from tests.support import make_df, collect_tuples, write_inputs
from tests.tiny_state import make_licence_record, make_pay_line, make_class_row


@pytest.fixture(scope="module")
def plan(spark, tmp_path_factory) -> PayrollPlan:
    input_tables = tiny_state.tables()
    input_tables["class_file"] = [
        make_class_row(n, 1, n, 70 + n) for n in range(1, 8)
    ] + [make_class_row(8, 1, 8, 71, school_year=2021)]
    input_tables["licences"] = [
        make_licence_record(71, "ADA", "LANE"),
        make_licence_record(72, "BO", "REED"),
        make_licence_record(72, "BO", "MOSS", school_year=2017),
        make_licence_record(73, "CY", "TWIN"),
        make_licence_record(74, "CY", "TWIN"),
        make_licence_record(75, "DI", "KNOWN"),
        make_licence_record(76, "ED", "COACH"),
    ]
    input_tables["payroll"] = [
        make_pay_line(1, "exact", "Ada Lane", 131, 10),
        make_pay_line(2, "near", "LANE, IDA", 131, 10),
        make_pay_line(3, "near", "LANE, IDA", 131, 10, fiscal_year=2021),
        make_pay_line(4, "new name", "REED, BO", 131, 10),
        make_pay_line(5, "old name", "MOS, BO", 131, 10),
        make_pay_line(6, "twin", "TWIN, CY", 131, 10),
        make_pay_line(7, "given", "NOBODY", 131, 10, licence_id=75),
        make_pay_line(8, "namesake", "KNOWN, DI", 131, 10),
        make_pay_line(9, "both", "COACH, ED", 198, 10, licence_id=99),
        make_pay_line(10, "both", "COACH, ED", 210, 10),
    ]
    input_dir = write_inputs(tmp_path_factory.mktemp("payroll"), **input_tables)
    return PayrollPlan(Inputs(spark, input_dir), Options(reclassify_benefits=True))


def test_keeps_earliest_match_pass_per_licensed_name_and_year(plan):
    assert collect_tuples(
        plan.matches.filter("teacher_id <= 72"),
        "teacher_id",
        "school_year",
        "employee_id",
        "match_pass",
    ) == [
        (71, 2020, "exact", 9),
        (71, 2021, "near", 14),
        (72, 2020, "new name", 1),
        (72, 2020, "old name", 14),
    ]


def test_each_pay_line_matches_at_most_one_teacher(plan):
    teacher_by_line = dict(collect_tuples(plan.flagged, "line_id", "teacher_id"))
    assert teacher_by_line == {
        1: 71,
        2: None,
        3: 71,
        4: 72,
        5: 72,
        6: 73,
        7: 75,
        8: None,
        9: 76,
        10: 76,
    }
    assert plan.flagged.count() == 10


def test_reclassifies_benefits_when_all_pay_is_noninstructional(plan):
    assert collect_tuples(
        plan.flagged.filter("teacher_id = 76"), "pay_type", "incourse"
    ) == [("NB", 0), ("O", 0)]


def test_teacher_without_licence_is_reported_as_unmatched(plan):
    assert collect_tuples(plan.unmatched, "teacher_id", "is_new") == [(77, False)]


def test_ingests_both_payroll_schemas_into_one_table(spark, tmp_path):
    def write_payroll_csv(district_dir: str, content: str) -> None:
        (tmp_path / "in" / district_dir).mkdir(parents=True)
        (tmp_path / "in" / district_dir / "payroll.csv").write_bytes(content.encode())

    write_payroll_csv(
        "AAAA",
        "line_id,fiscal_year,employee_id,licence_id,name,account_no,description,amount\r\n"
        '1,2020,007,71,"Lané, Ada ",10-1-2-3-131,,0.10\r\n',
    )
    write_payroll_csv(
        "district_code=BBBB",
        "line_id,fiscal_year,employee_id,name,account_no,description,amount\n"
        '2,2020,8,"",,"says ""hi""\nlicence_id",-1\n3,2020,8,,10.1,,2\n4,2020,8,,1-2-3-4-TBD,,3\n',
    )
    districts_df = make_df(spark, schemas.DISTRICTS, tiny_state.tables()["districts"])
    results = Results(spark, str(tmp_path / "out"))
    intake.ingest_payroll(str(tmp_path / "in"), districts_df, results)

    assert collect_tuples(results.read(intake.PAYROLL))[:2] == [
        (
            1,
            1,
            2020,
            "007",
            71,
            "Lané, Ada ",
            "10-1-2-3-131",
            None,
            Decimal("0.10"),
            None,
        ),
        (2, 2, 2020, "8", None, None, None, 'says "hi"\nlicence_id', -1, "no_account"),
    ]
    problems = collect_tuples(
        results.read(intake.ACCOUNT_PROBLEMS), "line_id", "problem"
    )
    assert problems == [(2, "no_account"), (3, "bad_layout"), (4, "bad_object")]

    write_payroll_csv("ZZZZ", "line_id\n")
    with pytest.raises(InputError, match="ZZZZ"):
        intake.ingest_payroll(str(tmp_path / "in"), districts_df, results)
