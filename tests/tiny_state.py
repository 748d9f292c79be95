"""Synthetic test data for a state with two districts, small enough to verify every figure by hand.

In 2020, district AAAA has one school with two classes of one teacher each. Ada Lane teaches students 1
and 2 for 40,000 plus 10,000 in benefits; two letters of her name are transposed in payroll. Bo Reed teaches
student 1 for 30,000, and earns 2,000 more for coaching. Student 2 is in special education.
"""

from __future__ import annotations

import datetime
from decimal import Decimal


def make_class_row(
    row_id: int, student: int | None, class_id: int, teacher: int | None, **overrides
) -> dict:
    """Build a class file row for a full-year enrolment."""
    time_fields = {
        "t_scale": 1.0,
        "clength_student": 1.0,
        "clength_class": 1.0,
        "start_student": 0.0,
        "end_student": 1.0,
    }
    school_fields = {
        "district_id": 1,
        "school_year": 2020,
        "school_number": "100",
        "grade_level": 5,
    }
    id_fields = {
        "row_id": row_id,
        "student_id": student,
        "class_id": class_id,
        "teacher_id": teacher,
    }
    return {
        **id_fields,
        **school_fields,
        **time_fields,
        "inex_class": 1,
        "inex_viz_class": 1,
        **overrides,
    }


def make_pay_line(
    line_id: int, employee: str, name: str | None, code: int, amount: int, **overrides
) -> dict:
    """Build a payroll line, charged by default to general instruction at school 100."""
    base_fields = {
        "line_id": line_id,
        "district_id": 1,
        "fiscal_year": 2020,
        "employee_id": employee,
        "name": name,
    }
    return {
        **base_fields,
        "account_no": f"10-100-0100-1000-{code}",
        "amount": Decimal(amount),
        **overrides,
    }


def make_ledger_posting(
    ledger_id: int, code: int | None, total: int | str, **overrides
) -> dict:
    """Build a ledger posting, charged by default to general instruction at school 100."""
    account_fields = {
        "u_fund": 10,
        "u_location": "100",
        "u_program": "0100",
        "u_function": 1000,
        "u_object": code,
    }
    batch_fields = {
        "batch_id": 1,
        "loaded_at": datetime.datetime(2020, 7, 1, tzinfo=datetime.UTC),
    }
    base_fields = {
        "ledger_id": ledger_id,
        "district_id": 1,
        "fiscal_year": 2020,
        "total": Decimal(total),
    }
    return {**base_fields, **account_fields, **batch_fields, **overrides}


def make_licence_record(person: int, first: str, last: str, **overrides) -> dict:
    """Build a licence register record."""
    return {
        "person_id": person,
        "district_id": 1,
        "school_year": 2020,
        "first_name": first,
        "last_name": last,
        **overrides,
    }


def make_category(
    subcode: str,
    reported_as: str | None,
    field: str = "student_id",
    op: str = "filled",
    *args: str,
) -> dict:
    """Build a spending category allocated by weight to the class rows that match a single predicate."""
    rule = [{"alt": 1, "field": field, "op": op, "args": list(args)}]
    return {
        "subcode": subcode,
        "tc_name": reported_as,
        "weight_by": "wgt",
        "weight_rule": rule,
    }


def tables() -> dict[str, list]:
    """Return the rows of all synthetic input tables, keyed by table name."""
    return {
        "districts": [
            (1, "AAAA", "Alder Schools", "Alder", "5"),
            (2, "BBBB", "Birch Schools", "Birch", "10"),
        ],
        "class_file": [
            make_class_row(1, 1, 1, 71),
            make_class_row(2, 2, 1, 71, special_ed="Y"),
            make_class_row(3, 1, 2, 72),
            make_class_row(4, 3, 1, None, district_id=2),
        ],
        "licences": [
            make_licence_record(71, "ADA", "LANE"),
            make_licence_record(72, "BO", "REED"),
        ],
        "payroll": [
            make_pay_line(1, "01", "Lnae, Ada", 131, 40_000),
            make_pay_line(2, "01", "Lnae, Ada", 210, 10_000),
            make_pay_line(3, "02", "Bo Reed", 131, 30_000),
            make_pay_line(4, "02", "Bo Reed", 198, 2_000, description="Coaching"),
        ],
        "ledger": [
            make_ledger_posting(1, 131, 71_000),
            make_ledger_posting(2, 610, 600),
            make_ledger_posting(3, 610, 900, u_program="1200", u_location="005"),
            make_ledger_posting(4, 840, 5_000, u_program="9000", u_location="005"),
            make_ledger_posting(5, 610, 70, district_id=2),
        ],
        "location_crosswalk": [
            (1, 1, "100", "Alder Elementary", "Elementary"),
            (2, 1, "5", "District Office", "District"),
        ],
        "account_chart": [
            {"row_no": 1, "sheet": "program", "code": 100, "subcode": "F99"},
            {"row_no": 2, "sheet": "program", "code": 1200, "subcode": "U01"},
            {"row_no": 3, "sheet": "object", "code": 840, "subcode": "D50"},
            {"row_no": 4, "sheet": "pay_code", "code": 131, "pay_type": "S"},
            {"row_no": 5, "sheet": "pay_code", "code": 198, "pay_type": "O"},
        ],
        "spending_categories": [
            make_category("D50", None),
            make_category("F99", "Teaching"),
            make_category("L99", "Supplies"),
            make_category("U01", "Special Needs", "special_ed", "in", "Y"),
            make_category("Y99", "Buildings"),
        ],
        "district_filings": [
            {"district_id": 1, "fiscal_year": 2020, "depreciation": Decimal(400)}
        ],
    }
