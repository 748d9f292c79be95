"""Manually maintained mapping sheets, deduplicated to one effective entry per code.

Maintainers correct these sheets by appending rows, so the last row for a duplicated code takes precedence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from perpupil.functions.accounts import LOCATION_WIDTH, PROGRAM_WIDTH, zero_pad
from perpupil.functions.text import is_in, title_case
from perpupil.operators.groups import aggregate, derive_columns


def get_chart_sheet(
    chart_df: DataFrame, sheet: str, key_col: str, /, **columns: str
) -> DataFrame:
    """Return a sheet's latest row per code, with the code in ``key_col``. ``columns`` maps aliases to source columns."""
    entries_df = _get_chart_entries(chart_df, key_col, sheet)
    return aggregate(
        entries_df,
        [key_col],
        **{alias: f"max_by({source}, row_no)" for alias, source in columns.items()},
    )


def get_program_entries(chart_df: DataFrame, *sheets: str) -> DataFrame:
    """Return all rows of the given program sheets, with the code zero-padded to the ledger's format in ``u_program``."""
    return _get_chart_entries(chart_df, "u_program", *sheets)


def get_program_periods(chart_df: DataFrame) -> DataFrame:
    """Return each state program's ``p_desc`` and ``p_subcode`` per validity period ``[valid_from, valid_until)``.

    A null bound is open-ended. Any update in effect overrides the base chart, and among updates the sheet's
    last row takes precedence, not the latest start year. A program's periods never overlap.
    """
    entries_df = get_program_entries(chart_df, "program", "program_update").filter(
        "sheet = 'program' OR start_year IS NOT NULL"
    )
    changes_df = aggregate(
        derive_columns(
            entries_df, valid_from="IF(sheet = 'program', NULL, start_year)"
        ),
        ["u_program", "valid_from"],
        entry="max(struct(sheet = 'program_update' AS updated, row_no, description, subcode))",
    )
    window = "OVER (PARTITION BY u_program ORDER BY valid_from NULLS FIRST)"
    periods_df = derive_columns(
        changes_df,
        entry=f"max(entry) {window}",
        valid_until=f"lead(valid_from) {window}",
    )
    return periods_df.selectExpr(
        "u_program",
        "valid_from",
        "valid_until",
        "entry.description AS p_desc",
        "entry.subcode AS p_subcode",
    )


def district_programs(chart_df: DataFrame) -> DataFrame:
    """Return the district-specific ``own_subcode`` and ``own_desc`` for each program.

    An entry with a null subcode is too vague for categorization, but takes precedence for the description.
    """
    return aggregate(
        get_program_entries(chart_df, "district_program"),
        ["district_id", "u_program"],
        own_subcode="max_by(subcode, IF(subcode IS NULL, NULL, row_no))",
        own_desc=title_case("max_by(description, struct(subcode IS NULL, row_no))"),
    )


def sites(crosswalk_df: DataFrame, key_col: str) -> DataFrame:
    """Return the latest ``site_name`` and ``site_level`` per district and location, with the code in ``key_col``."""
    return aggregate(
        derive_columns(
            crosswalk_df, **{key_col: zero_pad("location_code", LOCATION_WIDTH)}
        ),
        ["district_id", key_col],
        site_name="max_by(school, row_no)",
        site_level="max_by(school_level, row_no)",
        site_row_no="max(row_no)",
    )


def get_head_office_locations(districts_df: DataFrame) -> DataFrame:
    """Return each district's head office ``u_location``, where amounts not assigned to a site are booked."""
    return districts_df.selectExpr(
        "district_id", f"{zero_pad('district_location', LOCATION_WIDTH)} AS u_location"
    )


def with_district_names(df: DataFrame, districts_df: DataFrame) -> DataFrame:
    """Add the statewide database's district identifiers: ``lea_id``, ``lea_code`` and ``lea_name``."""
    names_df = districts_df.selectExpr(
        "district_id",
        "district_id AS lea_id",
        "district_code AS lea_code",
        "entity_name AS lea_name",
    )
    return df.join(names_df, "district_id", "left")


def _get_chart_entries(chart_df: DataFrame, key_col: str, *sheets: str) -> DataFrame:
    code_expr = zero_pad("code", PROGRAM_WIDTH) if key_col == "u_program" else "code"
    return chart_df.filter(is_in("sheet", sheets)).selectExpr(
        "*", f"{code_expr} AS {key_col}"
    )
