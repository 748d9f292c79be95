"""Build the spending matrix from categorised expenses and audited filings.

Functions that take categorised expenses return the same result for the output of ``aggregate_category_totals``,
which has only a few rows per location and category regardless of transaction volume.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame

from perpupil.expenses import codebook as codes
from perpupil.functions.money import ZERO_MONEY, as_money, money_sum
from perpupil.functions.text import literal, is_in, recode
from perpupil.operators.groups import (
    aggregate,
    derive_columns,
    lookup_join,
    collect_with_limit,
    union_by_name,
)
from perpupil.sources.mappings import get_head_office_locations

DISTRICT_YEAR_KEY = ["district_id", "fiscal_year"]
LOCATION_YEAR_KEY = [*DISTRICT_YEAR_KEY, "u_location"]
MATRIX_KEY = [*LOCATION_YEAR_KEY, "subcode"]

# A minor fund is imputed when its ledger total differs from the audited total by more than this percentage.
IMPUTATION_THRESHOLD = 50
MAX_CATEGORIES = 5_000


def aggregate_category_totals(categorised: DataFrame) -> DataFrame:
    """Sum expenses by location, year, category and fund, the finest grain needed to build the matrix."""
    return aggregate(categorised, [*MATRIX_KEY, "u_fund"], total=money_sum("total"))


def missing_funds(filings: DataFrame, districts: DataFrame) -> DataFrame:
    """Return the ``audited`` amounts of minor funds above the imputation threshold, assigned to the head office.

    Debt service has no single category, so an ``itemised`` filing is exploded into one row per debt item.
    """
    fund_checks = filings.selectExpr(*DISTRICT_YEAR_KEY, "debt", "inline(fund_checks)")
    failed_checks = fund_checks.filter(
        f"abs(percent_diff) > {IMPUTATION_THRESHOLD} AND {is_in('fund_name', codes.MINOR_FUNDS)}"
    )
    items = failed_checks.selectExpr(
        "*",
        f"posexplode_outer(IF(fund_name = '{codes.DEBT_FUND_NAME}', debt, NULL)) AS (item_no, item)",
    )
    with_location = derive_columns(items, itemised="item_no IS NOT NULL").join(
        get_head_office_locations(districts), "district_id", "left"
    )
    return with_location.selectExpr(
        *DISTRICT_YEAR_KEY,
        "u_fund",
        "IF(itemised, 'Debt Service Fund', fund_name) AS fund_desc",
        "u_location",
        f"IF(itemised, item.subcode, {recode('fund_name', codes.MINOR_FUNDS)}) AS subcode",
        "itemised",
        "coalesce(IF(itemised, item.total, difference), 0) AS audited",
    )


def impute_funds(missing_amounts: DataFrame, categorised: DataFrame) -> DataFrame:
    """Build adjustment rows for missing funds. Debt items are net of amounts already in the ledger's debt fund."""
    category_key = [*DISTRICT_YEAR_KEY, "subcode"]
    booked_debt = aggregate(
        categorised.filter(f"u_fund = {codes.DEBT_FUND}"),
        category_key,
        booked=money_sum("total"),
    )
    shortfall_expr = as_money("audited - IF(itemised, coalesce(booked, 0), 0)")
    return derive_columns(
        lookup_join(missing_amounts, booked_debt, category_key), total=shortfall_expr
    ).drop("itemised", "audited", "booked")


def split_transport(categorised: DataFrame, filings: DataFrame) -> DataFrame:
    """Split each location's general transport spending by the district's filed shares, if any."""
    transport = aggregate(
        categorised.filter(f"subcode = '{codes.TRANSPORT}'"),
        LOCATION_YEAR_KEY,
        total=money_sum("total"),
    )
    share_cols = [purpose.lower() for purpose in codes.TRANSPORT_PURPOSES]
    with_shares = transport.join(
        filings.select(*DISTRICT_YEAR_KEY, *share_cols), DISTRICT_YEAR_KEY, "left"
    )
    with_shares = derive_columns(
        with_shares, t01=f"IF(coalesce({', '.join(share_cols)}) IS NULL, 1.0000, t01)"
    )
    unpivoted = with_shares.unpivot(
        [*LOCATION_YEAR_KEY, "total"], share_cols, "purpose", "share"
    ).filter("share IS NOT NULL")
    allocation_expr = as_money("bround(total * share, 2)")
    return unpivoted.selectExpr(
        *LOCATION_YEAR_KEY, "upper(purpose) AS subcode", f"{allocation_expr} AS total"
    )


def build_spending_matrix(
    categorised: DataFrame, adjustments: DataFrame, filings: DataFrame
) -> DataFrame:
    """Aggregate the spending to be allocated to students by location, year and category.

    Teacher pay is excluded because it is allocated through classes. Uncategorised spending
    defaults to miscellaneous.
    """
    other_spending = categorised.filter(f"subcode IS DISTINCT FROM '{codes.TRANSPORT}'")
    spending = union_by_name(
        other_spending, split_transport(categorised, filings), adjustments
    )
    spending = derive_columns(
        spending, subcode=f"coalesce(subcode, '{codes.MISCELLANEOUS}')"
    )
    return aggregate(
        spending.filter(f"subcode != '{codes.TEACHER_PAY}'"),
        MATRIX_KEY,
        total=money_sum("total"),
    )


def group_matrix_by_location(matrix: DataFrame) -> DataFrame:
    """Return one row per location and year, with the district's sorted ``subcodes`` and the location's ``totals``."""
    district_subcodes = aggregate(
        matrix, ["district_id"], subcodes="sort_array(collect_set(subcode))"
    )
    totals_expr = (
        f"transform(subcodes, subcode -> {_subcode_amount('subcode')}) AS totals"
    )
    return lookup_join(
        _collect_amounts_by_location(matrix), district_subcodes, ["district_id"]
    ).selectExpr(*LOCATION_YEAR_KEY, "subcodes", totals_expr)


def pivot_matrix(matrix: DataFrame) -> DataFrame:
    """Pivot the matrix to one row per location and year, with one column per category.

    Column names are case-insensitive, so when subcodes differ only in case, the later ones get a numeric suffix.
    """
    subcodes = sorted(
        row.subcode
        for row in collect_with_limit(
            matrix.select("subcode").distinct(), MAX_CATEGORIES, "subcodes"
        )
    )
    name_counts = Counter(LOCATION_YEAR_KEY)
    column_names = []
    for subcode in subcodes:
        name_counts[subcode.lower()] += 1
        column_names.append(
            subcode
            if name_counts[subcode.lower()] == 1
            else f"{subcode}_{name_counts[subcode.lower()]}"
        )
    pivoted = _collect_amounts_by_location(matrix).selectExpr(
        *LOCATION_YEAR_KEY, *(_subcode_amount(literal(subcode)) for subcode in subcodes)
    )
    return pivoted.toDF(*LOCATION_YEAR_KEY, *column_names)


def _collect_amounts_by_location(matrix: DataFrame) -> DataFrame:
    return aggregate(
        matrix,
        LOCATION_YEAR_KEY,
        amounts="map_from_entries(collect_list(struct(subcode, total)))",
    )


def _subcode_amount(subcode_expr: str) -> str:
    return f"coalesce(amounts[{subcode_expr}], {ZERO_MONEY})"
