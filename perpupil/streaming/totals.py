"""Streaming aggregations over uploads. All results are independent of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from perpupil.expenses.codebook import MISCELLANEOUS
from perpupil.expenses.defaults import resolve_chart, with_default_subcode
from perpupil.expenses.matrix import MATRIX_KEY
from perpupil.functions.accounts import IS_PURCHASE, PROGRAM_WIDTH, zero_pad
from perpupil.functions.money import money_sum
from perpupil.operators.groups import aggregate, derive_columns, flag_membership
from perpupil.payroll import reconciliation
from perpupil.sources.results import Results, Table
from perpupil.streaming.plumbing import start_upsert_stream

SPENDING_TOTALS = Table("running_spending_totals")
COMPENSATION_TOTALS = Table("running_compensation_totals")
ACCOUNT_CODE_REGISTER = Table("account_code_register")

ACCOUNT_SEGMENTS = ["fund", "program", "function", "object"]


def start_spending_totals(
    postings: DataFrame,
    chart: DataFrame,
    results: Results,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain purchase totals by location and default category, as a preview of the spending matrix."""
    purchases = with_default_subcode(postings.filter(IS_PURCHASE), resolve_chart(chart))
    totals = aggregate(
        derive_columns(purchases, subcode=f"coalesce(subcode, '{MISCELLANEOUS}')"),
        MATRIX_KEY,
        postings="count(*)",
        total=money_sum("total"),
        last_loaded_at="max(loaded_at)",
    )
    return start_upsert_stream(
        totals, results, SPENDING_TOTALS, MATRIX_KEY, trigger_interval
    )


def start_reconciliation(
    payroll: DataFrame,
    postings: DataFrame,
    results: Results,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain payroll and ledger compensation totals for reconciliation, regardless of which stream is ahead."""
    totals = reconciliation.compensation_totals(payroll, postings)
    return start_upsert_stream(
        totals, results, COMPENSATION_TOTALS, reconciliation.KEY, trigger_interval
    )


def start_code_register(
    postings: DataFrame,
    chart: DataFrame,
    results: Results,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Track when each district first used each account code, and whether it is in the state's chart of accounts."""
    stack_args = ", ".join(
        f"'{segment}', CAST(u_{segment} AS STRING)" for segment in ACCOUNT_SEGMENTS
    )
    unpivoted = postings.selectExpr(
        "*", f"stack({len(ACCOUNT_SEGMENTS)}, {stack_args}) AS (segment, code)"
    )
    key_columns = ["district_id", "segment", "code"]
    register = aggregate(
        unpivoted.filter("code IS NOT NULL"),
        key_columns,
        first_loaded_at="min(loaded_at)",
        first_ledger_id="min(struct(loaded_at, ledger_id)).ledger_id",
        postings="count(*)",
    )
    chart_codes = chart.selectExpr(
        "sheet AS segment",
        f"IF(sheet = 'program', {zero_pad('code', PROGRAM_WIDTH)}, CAST(code AS STRING)) AS code",
    )
    flagged_register = flag_membership(
        register, chart_codes, ["segment", "code"], "in_chart"
    )
    return start_upsert_stream(
        flagged_register, results, ACCOUNT_CODE_REGISTER, key_columns, trigger_interval
    )
