"""Convert capital spending into annual depreciation.

A new building is paid for over a few years but used for decades. Allocating its full cost to the students
enrolled in those years would distort comparisons between districts, so student totals exclude capital
outlay and include depreciation instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from perpupil.expenses import codebook as codes
from perpupil.expenses.matrix import DISTRICT_YEAR_KEY, LOCATION_YEAR_KEY
from perpupil.functions.money import ZERO_MONEY, as_money, money_sum
from perpupil.operators.groups import aggregate, derive_columns, union_by_name
from perpupil.sources.mappings import get_head_office_locations

USEFUL_LIFE_YEARS = 20


def depreciate(
    matrix: DataFrame,
    filings: DataFrame,
    districts: DataFrame,
    useful_life: int = USEFUL_LIFE_YEARS,
) -> DataFrame:
    """Compute depreciation rows at the grain of the spending matrix.

    Covers each district's years in the matrix, plus all audited years from its first matrix year onwards.
    The annual amount is the audited depreciation, falling back to a straight-line estimate; ``basis``
    records which. It is allocated to locations in proportion to ``capital_base``: the capital outlay and debt
    principal booked there within the useful life. If no location has a capital base, the head office gets the
    full amount. Allocations are differences of a running total, so they sum to the annual amount to the cent.
    """
    capital_by_year = matrix.filter(f"subcode = '{codes.CAPITAL_OUTLAY}'").selectExpr(
        "district_id",
        "u_location",
        "total",
        f"explode(sequence(fiscal_year, fiscal_year + {useful_life - 1})) AS fiscal_year",
    )
    assets = aggregate(
        capital_by_year, LOCATION_YEAR_KEY, capital_base=money_sum("total")
    ).filter("capital_base > 0")
    head_offices = get_head_office_locations(districts).withColumnRenamed(
        "u_location", "head_office"
    )
    first_years = aggregate(matrix, ["district_id"], first_year="min(fiscal_year)")
    audited_years = filings.join(first_years, "district_id").filter(
        "fiscal_year >= first_year AND depreciation IS NOT NULL"
    )
    location_years = (
        union_by_name(
            matrix.select(*DISTRICT_YEAR_KEY), audited_years.select(*DISTRICT_YEAR_KEY)
        )
        .distinct()
        .join(
            filings.select(*DISTRICT_YEAR_KEY, "depreciation"),
            DISTRICT_YEAR_KEY,
            "left",
        )
        .join(head_offices, "district_id", "left")
        .join(assets, DISTRICT_YEAR_KEY, "left")
        .filter("depreciation IS NOT NULL OR capital_base IS NOT NULL")
    )
    partition_clause = f"PARTITION BY {', '.join(DISTRICT_YEAR_KEY)}"
    running_totals = derive_columns(
        location_years,
        all_assets=as_money(f"sum(capital_base) OVER ({partition_clause})"),
        so_far=as_money(
            f"sum(capital_base) OVER ({partition_clause} ORDER BY u_location)"
        ),
    )
    running_totals = derive_columns(
        running_totals,
        amount=as_money(
            f"coalesce(depreciation, bround(all_assets / {useful_life}, 2))"
        ),
    )

    def cumulative_cents_expr(cumulative_assets: str) -> str:
        return f"(amount * 100 * {cumulative_assets}) DIV all_assets"

    allocation_expr = f"({cumulative_cents_expr('so_far')} - {cumulative_cents_expr('(so_far - capital_base)')}) * 0.01"
    return running_totals.selectExpr(
        *DISTRICT_YEAR_KEY,
        "IF(capital_base IS NULL, head_office, u_location) AS u_location",
        f"'{codes.DEPRECIATION}' AS subcode",
        "IF(depreciation IS NULL, 'straight_line', 'audited') AS basis",
        f"coalesce(capital_base, {ZERO_MONEY}) AS capital_base",
        f"{as_money(f'IF(capital_base IS NULL, amount, {allocation_expr})')} AS total",
    )
