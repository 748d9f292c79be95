"""Enrich expenses with descriptions and default categories from the state's chart of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from perpupil.functions.text import is_in
from perpupil.operators.groups import aggregate, derive_columns, union_by_name
from perpupil.scratch import materialize
from perpupil.sources.mappings import get_program_periods

# Output column -> source column for each chart sheet. The program sheet is handled separately.
_CHART_SHEET_COLUMNS = {
    "fund": {"fund_desc": "description"},
    "function": {"f_desc": "description", "f_subcode": "subcode"},
    "object": {"o_desc": "description", "o_subcode": "subcode"},
}


def resolve_chart(chart: DataFrame) -> DataFrame:
    """Materialize the valid state chart entries as a single table, so that each lookup only needs a scan."""
    latest_entries = aggregate(
        chart.filter(is_in("sheet", _CHART_SHEET_COLUMNS)),
        ["sheet", "code"],
        description="max_by(description, row_no)",
        subcode="max_by(subcode, row_no)",
    )
    return materialize(
        union_by_name(
            latest_entries,
            derive_columns(get_program_periods(chart), sheet="'program'"),
        ),
        "chart",
    )


def with_program_details(expenses: DataFrame, resolved_chart: DataFrame) -> DataFrame:
    """Add the ``p_desc`` and ``p_subcode`` in effect for each expense's fiscal year."""
    periods = resolved_chart.filter("sheet = 'program'").selectExpr(
        "u_program AS listed_program",
        "valid_from",
        "valid_until",
        "p_desc",
        "p_subcode",
    )
    join_condition = expr("""
        u_program = listed_program
        AND (valid_from IS NULL OR fiscal_year >= valid_from) AND (valid_until IS NULL OR fiscal_year < valid_until)
    """)
    return expenses.join(periods, join_condition, "left").drop(
        "listed_program", "valid_from", "valid_until"
    )


def with_default_subcode(expenses: DataFrame, resolved_chart: DataFrame) -> DataFrame:
    """Add descriptions for the four account codes and derive the default ``subcode``.

    The first non-null subcode is taken from the program, object and function, in that order, as the program
    best indicates an expense's purpose. ``default_aspect`` records which was used. ``expenses`` may be streaming.
    """
    enriched = with_program_details(expenses, resolved_chart)
    for sheet, column_mapping in _CHART_SHEET_COLUMNS.items():
        select_exprs = (
            f"{source} AS {alias}"
            for alias, source in {f"u_{sheet}": "code", **column_mapping}.items()
        )
        sheet_entries = resolved_chart.filter(f"sheet = '{sheet}'").selectExpr(
            *select_exprs
        )
        enriched = enriched.join(sheet_entries, f"u_{sheet}", "left")
    return derive_columns(
        enriched,
        subcode="coalesce(p_subcode, o_subcode, f_subcode)",
        default_aspect="""CASE
            WHEN p_subcode IS NOT NULL THEN 'program'
            WHEN o_subcode IS NOT NULL THEN 'object'
            WHEN f_subcode IS NOT NULL THEN 'function'
        END""",
    )
