"""Classify pay as instructional or non-instructional and aggregate it per teacher."""

from __future__ import annotations

from pyspark.sql import DataFrame

from perpupil.functions.accounts import ACCOUNT_CODES, starts_with
from perpupil.functions.money import money_sum, money_sum_or_zero
from perpupil.operators.groups import aggregate, derive_columns, lookup_join
from perpupil.payroll.cleaning import EMPLOYEE_YEAR_KEY
from perpupil.payroll.matching import NAME_FORMATS, TEACHER, TEACHER_YEAR_KEY
from perpupil.sources.mappings import get_chart_sheet

# Maps each pay profile column to the pay type it sums.
PAY_TYPES = {
    "inst_pay": "S",
    "inst_benefits": "B",
    "noninst_pay": "O",
    "noninst_benefits": "NB",
}
IS_INSTRUCTIONAL = "pay_type IN ('S', 'B')"

PAY_COLUMNS = [*PAY_TYPES, "total_instcomp", "total_comp"]
LICENCE_COLUMNS = [
    "license_level",
    "degree_summary",
    "nonintern_yrs",
    "intern_years",
    "intern_flag",
]
FLAGGED_COLUMNS = [
    "line_id",
    *EMPLOYEE_YEAR_KEY,
    "name",
    "description",
    *ACCOUNT_CODES,
    "amount",
    "teacher_id",
    "pay_type",
    "incourse",
]
PAID_TEACHER_YEAR_KEY = ["district_id", "fiscal_year", "teacher_id"]


def add_chart_pay_type(lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Look up ``pay_type`` by each line's object code. All object codes starting with 2 are benefits."""
    pay_codes = get_chart_sheet(chart, "pay_code", "u_object", pay_type="pay_type")
    return derive_columns(
        lookup_join(lines, pay_codes, ["u_object"]),
        pay_type=f"IF({starts_with('u_object', 2)}, 'B', pay_type)",
    )


def classify_teacher_lines(lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Add ``pay_type`` to teachers' pay lines, leaving it null for other employees."""
    return derive_columns(
        add_chart_pay_type(lines, chart),
        pay_type="IF(teacher_id IS NULL, NULL, pay_type)",
    )


def flag_instructional(lines: DataFrame) -> DataFrame:
    """Set ``incourse`` to 1 on pay that is allocated to students through their teacher's classes."""
    return derive_columns(
        lines, incourse=f"IF(teacher_id IS NOT NULL AND {IS_INSTRUCTIONAL}, 1, 0)"
    )


def reclassify_benefits(lines: DataFrame) -> DataFrame:
    """Reclassify benefits as non-instructional where none of the teacher's pay that year was instructional.

    Adds ``salary_share``, the instructional fraction of that pay, which is null if any line has no pay type.
    """
    inst_pay = money_sum_or_zero("amount", "pay_type = 'S'")
    total_pay = money_sum_or_zero("amount", "pay_type IN ('S', 'O')")
    salary_shares = aggregate(
        lines.filter("teacher_id IS NOT NULL"),
        PAID_TEACHER_YEAR_KEY,
        salary_share=f"IF(bool_or(pay_type IS NULL), NULL, try_divide(double({inst_pay}), double({total_pay})))",
    )
    joined = lookup_join(lines, salary_shares, PAID_TEACHER_YEAR_KEY)
    return flag_instructional(
        derive_columns(
            joined, pay_type="IF(pay_type = 'B' AND salary_share = 0, 'NB', pay_type)"
        )
    )


def build_pay_profile(
    flagged_lines: DataFrame, roster: DataFrame, licences: DataFrame
) -> DataFrame:
    """Return one row per rostered teacher and year with pay by type, name and licence attributes.

    Pay is null for teachers not found in payroll. The breakdown by type is also null if any of the
    teacher's lines has no pay type, since one of the totals would be understated.
    """
    sum_exprs = {
        column: money_sum_or_zero("amount", f"pay_type = '{pay_type}'")
        for column, pay_type in PAY_TYPES.items()
    }
    pay_type_aggs = {
        column: f"IF(bool_or(pay_type IS NULL), NULL, {total})"
        for column, total in sum_exprs.items()
    }
    pay = aggregate(
        flagged_lines.filter("teacher_id IS NOT NULL").withColumnRenamed(
            "fiscal_year", "school_year"
        ),
        TEACHER_YEAR_KEY,
        **pay_type_aggs,
        total_instcomp=money_sum_or_zero("amount", IS_INSTRUCTIONAL),
        total_comp=money_sum("amount"),
    )
    teacher_licences = licences.withColumnRenamed("person_id", "teacher_id")
    names = aggregate(teacher_licences, TEACHER, teacher_name=f"min({NAME_FORMATS[0]})")
    attributes = aggregate(
        teacher_licences,
        TEACHER_YEAR_KEY,
        **{column: f"max({column})" for column in LICENCE_COLUMNS},
    )
    profile = (
        roster.join(pay, TEACHER_YEAR_KEY, "left")
        .join(attributes, TEACHER_YEAR_KEY, "left")
        .join(names, TEACHER, "left")
    )
    return profile.selectExpr(
        *TEACHER_YEAR_KEY,
        "coalesce(teacher_name, '') AS teacher_name",
        *PAY_COLUMNS,
        *LICENCE_COLUMNS,
    )
