"""Build the full set of categorised transactions and prepare it for export to the statewide database."""

from __future__ import annotations

from pyspark.sql import DataFrame

from perpupil.expenses import codebook as codes
from perpupil.expenses.swap import DISTRICT_LABEL_COLUMNS, TRANSACTION_COLUMNS
from perpupil.functions.accounts import ACCOUNT_CODES
from perpupil.functions.text import is_in
from perpupil.operators.fill import fill_gaps
from perpupil.operators.groups import (
    aggregate,
    derive_columns,
    lookup_join,
    union_by_name,
)
from perpupil.scratch import materialize

# Account code column -> its description column.
DESCRIPTION_COLUMNS = {
    "u_fund": "fund_desc",
    "u_program": "p_desc",
    "u_function": "f_desc",
    "u_object": "o_desc",
}

# Sort ledger postings first, then payroll-only lines, then adjustments.
_LINE_SORT_KEY = "struct(ledger_id IS NULL, ledger_id, line_id IS NULL, line_id)"

# Columns retained for each categorised expense, and therefore available to the export's field list.
LINE_COLUMNS = [
    "ledger_id",
    "line_id",
    *TRANSACTION_COLUMNS,
    *DISTRICT_LABEL_COLUMNS,
    *DESCRIPTION_COLUMNS.values(),
    "site_name",
    "site_level",
    "incourse",
    "default_aspect",
    "default_subcode",
    "rule_subcode",
    "subcode",
]
EXPORT_FIELDS = [
    "lea_id",
    "lea_code",
    "lea_name",
    "ledger_id",
    "line_id",
    "fiscal_year",
    "total",
    "description",
    *ACCOUNT_CODES,
    "subcode",
    "expense_category",
    "pc",
    "pc_name",
    "flag_alloc_ex",
]
# Columns whose data would be lost if they were omitted from the database's field list.
DELIVERED_COLUMNS = [
    *EXPORT_FIELDS,
    *DESCRIPTION_COLUMNS.values(),
    "name",
    "incourse",
    *DISTRICT_LABEL_COLUMNS,
]


def append_adjustments(categorised: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Append the imputed fund amounts as transactions with zeroed program, function and object codes."""
    adjustment_lines = derive_columns(
        adjustments,
        description="'CAFR ADJUSTMENT'",
        u_program="'0000'",
        u_function="0",
        u_object="0",
    )
    return union_by_name(categorised, adjustment_lines)


def fill_descriptions(lines: DataFrame) -> DataFrame:
    """Fill null account descriptions from the nearest line with the same district and code.

    The chart describes a fund, function or object on either all of its lines or none. Only adjustments,
    which sort last, can differ, so taking the first description is equivalent to taking the nearest.
    Program descriptions vary by year, so programs with partially null descriptions are filled in line order.
    """
    program_key = ["district_id", "u_program"]
    programs_with_gaps = aggregate(
        lines, program_key, patchy="count(p_desc) BETWEEN 1 AND count(*) - 1"
    ).filter("patchy")
    programs_with_gaps = materialize(programs_with_gaps, "patchy-programs")
    with_gaps, without_gaps = (
        lookup_join(lines, programs_with_gaps, program_key, how)
        for how in ("left_semi", "left_anti")
    )
    filled = union_by_name(
        without_gaps, fill_gaps(with_gaps, program_key, ["p_desc"], _LINE_SORT_KEY)
    )
    for code_col in ("u_fund", "u_function", "u_object"):
        desc_col = DESCRIPTION_COLUMNS[code_col]
        descriptions = (
            lines.filter(f"{desc_col} IS NOT NULL")
            .select("district_id", code_col, "fiscal_year", desc_col)
            .distinct()
        )
        first_descriptions = aggregate(
            descriptions,
            ["district_id", code_col],
            first_text=f"min(struct(fiscal_year, {desc_col})).{desc_col}",
        )
        filled = derive_columns(
            lookup_join(filled, first_descriptions, ["district_id", code_col]),
            **{desc_col: f"coalesce({desc_col}, first_text)"},
        )
        filled = filled.drop("first_text")
    return filled


def label_lines(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Add category and parent category labels, and set ``flag_alloc_ex`` on lines excluded from student totals."""
    lines = derive_columns(lines, subcode=f"coalesce(subcode, '{codes.MISCELLANEOUS}')")
    is_instructional = is_in("subcode", [codes.TEACHER_PAY, codes.DISTRICT_SPECIFIC])
    return derive_columns(
        lines.join(
            categories.select("subcode", "expense_category", "pc", "pc_name"),
            "subcode",
            "left",
        ),
        expense_category=f"IF(subcode = '{codes.TEACHER_PAY}', 'Teacher Pay', expense_category)",
        pc=f"IF({is_instructional}, 'F', pc)",
        pc_name=f"IF({is_instructional}, 'Instructional Related Expenses', pc_name)",
        flag_alloc_ex=f"IF({is_in('subcode', [codes.CAPITAL_OUTLAY, codes.OUTSIDE_SCHOOL_AGE])}, 1, 0)",
    )
