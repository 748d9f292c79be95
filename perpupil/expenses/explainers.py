"""Public-facing explainers describing who each category's spending is allocated to, and why.

Statewide explainers come from ``spending_categories``. A row in the optional ``district_explainers`` table
adds or overrides an explainer for one district. Overrides replace the whole entry, including with null fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from perpupil.functions.money import money_sum_or_zero
from perpupil.functions.text import is_in
from perpupil.operators.groups import (
    aggregate,
    derive_columns,
    lookup_join,
    union_by_name,
)

CATEGORY_KEY = ["district_id", "subcode"]

# These transport purposes are split from general transport and covered by its explainer.
EXPLAINER_EXEMPT_SUBCODES = ["T08", "T09", "T10"]

_TEXT_COLUMNS = ["expense_category", "allocated_to", "why"]
_PROBLEM_EXPR = f"""CASE
    WHEN origin IS NULL THEN IF({is_in("subcode", EXPLAINER_EXEMPT_SUBCODES)}, NULL, 'missing')
    WHEN expense_category IS NULL OR allocated_to IS NULL THEN 'incomplete'
    WHEN why IS NULL AND allocated_to NOT ILIKE '%not allocated%' THEN 'incomplete'
END"""


def merge_explainers(
    matrix: DataFrame, categories: DataFrame, district_explainers: DataFrame
) -> DataFrame:
    """Return the effective explainer for every category in which a district has spending or its own explainer.

    ``origin`` is 'district', 'state', or null if there is no entry. ``problem`` flags 'missing' or 'incomplete'
    explainers; unallocated spending does not require a ``why``.
    """
    return _join_explainers(
        union_by_name(matrix, district_explainers.select(*CATEGORY_KEY).dropna()),
        categories,
        district_explainers,
    )


def explainer_gaps(
    matrix: DataFrame, categories: DataFrame, district_explainers: DataFrame
) -> DataFrame:
    """Return each district's categories that have spending but a missing or incomplete explainer."""
    explainers = _join_explainers(matrix, categories, district_explainers)
    return explainers.filter("problem IS NOT NULL").select(
        *CATEGORY_KEY, "problem", "total"
    )


def _join_explainers(
    amounts: DataFrame, categories: DataFrame, district_explainers: DataFrame
) -> DataFrame:
    text_fields = ", ".join(_TEXT_COLUMNS)
    state_explainers = categories.filter("explainer IS NOT NULL").select(
        "subcode", "expense_category", "explainer.*"
    )
    defaults = state_explainers.selectExpr(
        "subcode", f"struct('state' AS origin, {text_fields}) AS state"
    )
    overrides = aggregate(
        district_explainers,
        CATEGORY_KEY,
        own=f"max(struct(row_no, struct('district' AS origin, {text_fields}) AS own)).own",
    )
    totals = aggregate(amounts, CATEGORY_KEY, total=money_sum_or_zero("total"))
    resolved = derive_columns(
        lookup_join(
            lookup_join(totals, overrides, CATEGORY_KEY), defaults, ["subcode"]
        ),
        entry="coalesce(own, state)",
    )
    return derive_columns(
        resolved.select(*CATEGORY_KEY, "entry.*", "total"), problem=_PROBLEM_EXPR
    )
