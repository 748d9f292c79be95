"""Merge ledger and payroll records into a single expenses table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from perpupil.functions.accounts import ACCOUNT_CODES, IS_PURCHASE
from perpupil.operators.groups import derive_columns, lookup_join, union_by_name
from perpupil.scratch import materialize

EXPENSE_ID_COLUMNS = ["ledger_id", "line_id", "district_id", "fiscal_year"]
TRANSACTION_COLUMNS = [
    "district_id",
    "fiscal_year",
    *ACCOUNT_CODES,
    "name",
    "description",
    "total",
]

# District-specific labels for a posting's location, program, function and object.
DISTRICT_LABEL_COLUMNS = ["org2", "program2", "function2", "cat2"]


def filter_ledger_purchases(ledger: DataFrame) -> DataFrame:
    """Return the ledger postings that are known not to be pay or benefits."""
    return ledger.filter(IS_PURCHASE).select(
        "ledger_id", *TRANSACTION_COLUMNS, *DISTRICT_LABEL_COLUMNS
    )


def payroll_to_expenses(payroll: DataFrame) -> DataFrame:
    """Convert pay lines, flagged or not, to the expense schema, filling missing columns with nulls."""
    optional_column_types = {
        "ledger_id": "BIGINT",
        "line_id": "BIGINT",
        "incourse": "INT",
        **dict.fromkeys(DISTRICT_LABEL_COLUMNS, "STRING"),
    }
    null_columns = {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in optional_column_types.items()
        if name not in payroll.columns
    }
    return derive_columns(payroll.withColumnRenamed("amount", "total"), **null_columns)


class PurchaseSplit(NamedTuple):
    """Ledger purchases, split by whether they may also appear in payroll."""

    ledger_only: DataFrame
    possible_refunds: DataFrame


def split_purchases(ledger: DataFrame, pay_lines: DataFrame) -> PurchaseSplit:
    """Split ledger purchases by whether the district's payroll refunds purchases under the same object code.

    The few matching object codes are materialized so that Spark plans with their actual size instead of
    an estimate based on the payroll table.
    """
    purchases = filter_ledger_purchases(ledger)
    join_keys = ["district_id", "u_object"]
    refund_objects = materialize(
        pay_lines.filter(IS_PURCHASE).select(*join_keys).distinct(), "refund-objects"
    )
    ledger_only, candidates = (
        lookup_join(purchases, refund_objects, join_keys, how)
        for how in ("left_anti", "left_semi")
    )
    return PurchaseSplit(ledger_only, materialize(candidates, "possible-refunds"))


def swap_compensation(purchases: PurchaseSplit, payroll: DataFrame) -> DataFrame:
    """Combine ledger purchases with all of payroll, which replaces the ledger's less detailed pay postings.

    Staff refunds go through payroll and are also posted as purchases. Rows that match on both sides are
    merged into one row with both a ``ledger_id`` and a ``line_id``. Only possible refunds can match, so
    most of both tables is never shuffled. A left join plus an anti join is used because Spark cannot
    split a skewed key in a full outer join.
    """
    pay_lines = payroll.select("line_id", *TRANSACTION_COLUMNS, "incourse")
    candidates = purchases.possible_refunds
    refunds = pay_lines.filter(IS_PURCHASE)
    return union_by_name(
        purchases.ledger_only,
        lookup_join(candidates, refunds, TRANSACTION_COLUMNS),
        lookup_join(
            refunds,
            candidates.select(*TRANSACTION_COLUMNS).distinct(),
            TRANSACTION_COLUMNS,
            "left_anti",
        ),
        pay_lines.filter(f"{IS_PURCHASE} IS NOT TRUE"),
    )
