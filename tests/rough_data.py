"""Build a fuzzed copy of the smallest sample dataset, with many synthetic data quality issues injected for testing."""

from __future__ import annotations

import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from perpupil.sources import schemas
from tests.support import write_inputs

NON_NULL_COLUMNS = {
    "row_id",
    "line_id",
    "ledger_id",
    "row_no",
    "district_id",
    "school_year",
    "fiscal_year",
    "class_id",
    "inex_class",
    "inex_viz_class",
    "amount",
    "total",
    "employee_id",
    "batch_id",
    "loaded_at",
    "person_id",
    "service",
    "location_code",
    "code",
    "sheet",
}
NON_NULL_COLUMN_BY_TABLE = {
    "class_file": "school_number",
    "teacher_exclusions": "teacher_id",
    "spending_categories": "subcode",
}
ID_COLUMN_BY_TABLE = {
    "class_file": "row_id",
    "payroll": "line_id",
    "ledger": "ledger_id",
}
ADDED_ID_OFFSET = 10**15

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    'a "quoted", piped | text',
    "two\nlines",
    "back\\slash",
    "it's ${user.name}",
    "Ünï 😀",
]
EDGE_CASE_VALUES = {
    "class_file": {
        "school_number": ["010", "20"],
        "grade_level": [-1, 0, 13],
        "t_scale": [0.0, 3.5],
        "clength_class": [0.0],
        "total_membership": [0.0],
        "lprof": [0.0, 0.5, 2.5, 3.5, 4.5, 7.0],
        "sgp_mean": [12.125, 50.375, 33.333333],
        "special_ed": ["y", "Y ", ""],
        "homeless": [6, -1],
        "migrant": [2],
        "school_course_title": EDGE_CASE_TEXTS,
        "subject": ["science", ""],
        "school": EDGE_CASE_TEXTS,
    },
    "payroll": {
        "account_no": [
            "",
            "-----",
            "----",
            "10-5-100-1000-131",
            "10-1234-18-12345-1000-2",
            "10-102-0100-1000-131\n",
            "1-2-3-4-5-6-7",
            "10-102-0100-1000-0000000131",
            "10-102-0100-1000- 131",
            "١٠-102-0100-1000-١٣١",
            "31-102-6210-2700-830",
            "10-010-0100-2300-111",
            "10-010-0100-2400-121",
            "10-010-2300-1000-144",
        ],
        "name": ["", "A", "x" * 300, *EDGE_CASE_TEXTS],
        "description": EDGE_CASE_TEXTS,
        "amount": [Decimal("0.00"), Decimal("-5000.01")],
    },
    "ledger": {
        "u_location": ["", "5", " 10", "1234", "A,B", "010\n", 'q"t'],
        "u_program": [
            "",
            "100",
            "02300",
            "3650",
            "6",
            "62",
            "6450",
            "66XX",
            "7000",
            "2300\n",
            "0000",
            "9" * 25,
        ],
        "u_object": [-4, 0, 4, 99, 300, 450, 799, 830, 4000],
        "u_function": [0, 4, 27, 31, 33, 4999, -2700],
        "u_fund": [21, 23, 26, 31, 77],
        "name": EDGE_CASE_TEXTS,
        "description": EDGE_CASE_TEXTS,
        "total": [Decimal("0.00"), Decimal("0.50"), Decimal("-1.50")],
    },
    "licences": {
        "middle_name": ["", "😀é"],
        "maiden_name": ["", "ROE"],
        "first_name": ["", "Al"],
    },
    "teacher_exclusions": {"years_text": ["Fall 2019", "2018-2020", ""]},
    "student_services": {
        "school_number": [10, 20],
        "service": ["Bus", "other"],
        "meal_count": [0.0],
    },
    "course_grades": {"core_code": ["", "123456789"]},
    "location_crosswalk": {
        "school": [
            "District Maintenance",
            "Special Ed Transportation",
            "transportation",
            "",
        ],
        "school_level": ["District", "district", "Preschool Annex"],
    },
    "account_chart": {
        "subcode": ["f99", "A99", "P99", "T01", "U02", "M99", "Y99", "a.b`c"],
        "description": EDGE_CASE_TEXTS,
    },
}


def _make_condition(field: str, op: str, *args: str | None, alt: int = 1) -> dict:
    return {"alt": alt, "field": field, "op": op, "args": list(args)}


_IS_VISIBLE_CONDITION = _make_condition("inex_viz_class", "in", "1", "01")
EDGE_CASE_CATEGORIES = [
    {
        "subcode": "f99",
        "tc_name": "it's",
        "weight_by": "one",
        "weight_rule": [_IS_VISIBLE_CONDITION],
    },
    {
        "subcode": "a.b`c",
        "tc_name": "IT'S",
        "weight_by": "meal_count",
        "weight_rule": [_make_condition("row_id", "filled")],
    },
]
EDGE_CASE_RULES = {
    "A09": [
        _make_condition("school_course_title", "contains", "${user.name}", "\\", None),
        _make_condition("t_scale", "in", "0.5", alt=2),
    ],
    "B99": [
        _make_condition("no_such_field", "filled"),
        _make_condition("gpa", "between", "1", alt=2),
        _make_condition("gpa", "ge", "3.5", alt=3),
    ],
    "L99": [
        _make_condition("period_student", "gt", "2"),
        _make_condition("gpa_points", "filled"),
        _make_condition("gpa", "lt", "many", alt=2),
    ],
    "O99": [
        _make_condition("grade_level", "in"),
        _make_condition("grade_level", "contains", "1", alt=2),
    ],
    "M99": [],
}


def write_fuzzed_copy(source_dir: str, output_dir: Path, seed: int = 7) -> str:
    """Write a copy with random nulls, edge-case values and duplicate rows, preserving only guaranteed input constraints."""
    rng = random.Random(seed)
    tables = {}
    for name in sorted({*schemas.REQUIRED_TABLES, "course_grades"}):
        rows = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        if name == "licences":
            rows = list(
                {
                    (row["district_id"], row["person_id"], row["school_year"]): row
                    for row in rows
                }.values()
            )
        if name != "districts":
            for row in rows:
                _corrupt_row(name, row, rng)
        if name in ID_COLUMN_BY_TABLE or name in (
            "licences",
            "student_services",
            "course_grades",
            "teacher_exclusions",
        ):
            rows += [
                _duplicate_row(name, row, rng) for row in rows if rng.random() < 0.05
            ]
        rng.shuffle(rows)
        tables[name] = rows
    for category in tables["spending_categories"]:
        if category["subcode"] in EDGE_CASE_RULES:
            category.update(
                weight_by="wgt", weight_rule=EDGE_CASE_RULES[category["subcode"]]
            )
    tables["spending_categories"] += EDGE_CASE_CATEGORIES
    tables["payroll"] += _make_duplicate_employees(tables["payroll"])
    tables["class_file"] += _make_outlier_size_classes(tables["class_file"][0])
    return write_inputs(output_dir, **tables)


def _make_duplicate_employees(payroll: list[dict]) -> list[dict]:
    """Duplicate some payroll lines under new employee ids to create ambiguous name matches."""
    return [
        {
            **line,
            "line_id": ADDED_ID_OFFSET + i,
            "employee_id": f"{line['employee_id']}-b",
        }
        for i, line in enumerate(payroll[:20])
    ]


def _make_outlier_size_classes(template_row: dict) -> list[dict]:
    """Build rows for several classes in one subject, including one small and one large class size outlier."""
    base_row = {**template_row, "subject": "Choir", "inex_class": 1, "grade_level": 5}
    return [
        {
            **base_row,
            "row_id": ADDED_ID_OFFSET + 100 * class_idx + student_idx,
            "class_id": ADDED_ID_OFFSET + class_idx,
            "student_id": ADDED_ID_OFFSET + student_idx,
        }
        for class_idx, size in enumerate([1, 5, 5, 6, 6, 6, 7, 15])
        for student_idx in range(size)
    ]


def _corrupt_row(table_name: str, row: dict, rng: random.Random) -> None:
    for column in row:
        draw = rng.random()
        if (
            draw < 0.01
            and column not in NON_NULL_COLUMNS
            and column != NON_NULL_COLUMN_BY_TABLE.get(table_name)
        ):
            row[column] = None
        elif draw > 0.95 and column in EDGE_CASE_VALUES.get(table_name, ()):
            row[column] = rng.choice(EDGE_CASE_VALUES[table_name][column])


def _duplicate_row(table_name: str, row: dict, rng: random.Random) -> dict:
    if table_name not in ID_COLUMN_BY_TABLE:
        return dict(row)
    return {
        **row,
        ID_COLUMN_BY_TABLE[table_name]: row[ID_COLUMN_BY_TABLE[table_name]]
        + rng.choice([-1, 1, 2]) * 10**12,
    }
