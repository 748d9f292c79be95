"""Aggregate raw payroll lines to one row per employee, year and account."""

from __future__ import annotations

from pyspark.sql import DataFrame

from perpupil.functions.accounts import ACCOUNT_CODES, parse_account_codes
from perpupil.functions.money import money_sum
from perpupil.operators.groups import (
    aggregate,
    derive_columns,
    lookup_join,
    compute_modes,
)

EMPLOYEE_KEY = ["district_id", "employee_id"]
EMPLOYEE_YEAR_KEY = ["district_id", "fiscal_year", "employee_id"]
CLEAN_COLUMNS = [
    "line_id",
    *EMPLOYEE_YEAR_KEY,
    "licence_id",
    "name",
    "account_no",
    "description",
    *ACCOUNT_CODES,
    "amount",
]


def clean_payroll(payroll: DataFrame) -> DataFrame:
    """Return the aggregated payroll lines with each employee's canonical name."""
    return lookup_join(
        merge_lines(payroll), resolve_employee_names(payroll), EMPLOYEE_KEY
    ).select(*CLEAN_COLUMNS)


def merge_lines(payroll: DataFrame) -> DataFrame:
    """Aggregate payroll lines to account level and parse the account number into its codes.

    Each merged row keeps its minimum ``line_id``. Total amounts are preserved.
    """
    merged = aggregate(
        payroll,
        [*EMPLOYEE_YEAR_KEY, "licence_id", "account_no", "description"],
        line_id="min(line_id)",
        amount=money_sum("amount"),
    )
    return derive_columns(merged, **parse_account_codes())


def resolve_employee_names(payroll: DataFrame) -> DataFrame:
    """Return each employee's most frequent uppercased ``name``, since payroll systems spell names inconsistently."""
    return compute_modes(
        derive_columns(payroll, name="upper(name)"),
        EMPLOYEE_KEY,
        "line_id",
        name="name",
    )


def build_staff_list(payroll: DataFrame) -> DataFrame:
    """Return one row per employee-year and ``licence_id`` in the payroll, with the canonical ``name``."""
    return lookup_join(
        payroll.select(*EMPLOYEE_YEAR_KEY, "licence_id").distinct(),
        resolve_employee_names(payroll),
        EMPLOYEE_KEY,
    )


def get_payroll_year_range(payroll: DataFrame) -> DataFrame:
    """Return the ``first_year`` and ``last_year`` of payroll data for each district."""
    return aggregate(
        payroll,
        ["district_id"],
        first_year="min(fiscal_year)",
        last_year="max(fiscal_year)",
    )
