"""Allocate the spending matrix to seats.

Expenses booked at a school form a cost pool for that school's seats; all other expenses form a
district-wide pool. A pool's ``rate`` is its amount per unit of weight. Rates are computed from totals
per school and rule, then attached to seats with a single join on the school key, so seat rows never
fan out by the number of categories.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from perpupil.blocks import split_by_block_span
from perpupil.classes.weights import CLASS_KEY, SCHOOL_YEAR_KEY, STUDENT_YEAR_KEY
from perpupil.expenses import codebook as codes
from perpupil.functions.money import money_sum, ratio_or_zero
from perpupil.functions.text import literal, string_array
from perpupil.operators.groups import (
    BLOCK,
    aggregate,
    derive_columns,
    left_join,
    lookup_join,
    union_by_name,
    replicate_to_blocks,
)
from perpupil.scratch import materialize
from perpupil.students.claims import (
    explode_matched_rules,
    total_cost_expr,
    rule_cost_expr,
)
from perpupil.students.rules import RuleBook

DISTRICT_YEAR_KEY = ["district_id", "school_year"]
POOL_KEY = [*SCHOOL_YEAR_KEY, "subcode"]
SCHOOL_RULE_KEY = [*SCHOOL_YEAR_KEY, "rule"]

# Each pool's contribution to a seat's totals, per unit of weight.
SPENDING_MEASURES = {
    "course_subject_expense": "IF(course_subject = 'Y', rate, 0)",
    "reported_expense": "IF(tc_name IS NOT NULL, rate, 0)",
    "net_capital": f"CASE subcode WHEN '{codes.CAPITAL_OUTLAY}' THEN rate WHEN '{codes.DEPRECIATION}' THEN -rate END",
}
SEAT_AMOUNT_COLUMNS = [
    "teacher_pay",
    "course_subject_expense",
    "total_expense_c",
    "all_cd",
]
SPENDING_COLUMNS = [
    *SEAT_AMOUNT_COLUMNS,
    "total_expense_s",
    "teacher_pay_c",
    "total_wgt",
]


def aggregate_rule_weights(
    seats: DataFrame, keys: Sequence[str] = SCHOOL_YEAR_KEY
) -> DataFrame:
    """Count matching seats and sum their weights per rule and school, or per rule and finer-grained ``keys``.

    Every seat is also counted under a null rule, so each group has exactly one null-rule row.
    """
    return aggregate(
        explode_matched_rules(seats),
        [*keys, "rule"],
        weighted_rows="count(*)",
        weight_total="sum(weight)",
    )


def expand_rules_to_categories(
    rule_metrics: DataFrame, rulebook: RuleBook
) -> DataFrame:
    """Expand per-rule metrics to one row for each ``subcode`` that uses the rule in that district."""
    categories = rulebook.categories_in(rule_metrics).select(
        "district_id", "subcode", "rule"
    )
    return rule_metrics.join(categories, ["district_id", "rule"])


def build_money_pools(
    matrix: DataFrame, weights: DataFrame, rulebook: RuleBook
) -> DataFrame:
    """Build the cost pools with their ``scope``, ``money``, ``weight_total``, ``rate`` and category attributes.

    A district pool has a null ``school_number``. A pool with no matching weight has rate 0: its amount
    stays unallocated and does not roll up from the school to the district.
    """
    expenses = matrix.withColumnsRenamed(
        {"fiscal_year": "school_year", "u_location": "school_number"}
    )
    schools = weights.filter("rule IS NULL").selectExpr(
        *SCHOOL_YEAR_KEY, "true AS at_school"
    )
    expenses = derive_columns(
        expenses.join(schools, SCHOOL_YEAR_KEY, "left"),
        school_number="IF(at_school, school_number, NULL)",
    )
    pools = rulebook.describe(aggregate(expenses, POOL_KEY, money=money_sum("total")))
    weight_totals = weights.groupingSets(
        [SCHOOL_RULE_KEY, [*DISTRICT_YEAR_KEY, "rule"]], *SCHOOL_RULE_KEY
    ).agg(expr("sum(weight_total) AS weight_total"))
    return derive_columns(
        lookup_join(pools, weight_totals, SCHOOL_RULE_KEY),
        scope="IF(school_number IS NULL, 'district', 'school')",
        rate=ratio_or_zero("double(money)", "weight_total"),
    )


def join_school_rates(pools: DataFrame, rule_metrics: DataFrame) -> DataFrame:
    """Join metrics per school and rule to the matching school and district pools that have a nonzero rate."""
    scoped_metrics = rule_metrics.selectExpr(
        "*", "explode(array(school_number, NULL)) AS pool_school"
    )
    nonzero_pools = (
        pools.filter("rate != 0")
        .withColumnRenamed("school_number", "pool_school")
        .drop("money", "weight_total")
    )
    return lookup_join(
        scoped_metrics,
        nonzero_pools,
        [*DISTRICT_YEAR_KEY, "pool_school", "rule"],
        "inner",
    ).drop("pool_school")


def build_rate_arrays(rates: DataFrame, /, **measures: str) -> DataFrame:
    """Return one row per school with, for each measure, an array of rates per unit of weight indexed by rule.

    A measure is an expression over the columns of ``rates``, such as ``IF(scope = 'school', rate, 0)``.
    """
    return _aggregate_rate_arrays(
        rates, "rule", {name: f"sum({measure})" for name, measure in measures.items()}
    )


def allocate(seats: DataFrame, prices: DataFrame) -> DataFrame:
    """Add each seat's allocated amount for every measure in the ``prices`` rate arrays."""
    amount_exprs = {
        name: total_cost_expr(name)
        for name in prices.columns
        if name not in SCHOOL_YEAR_KEY
    }
    return derive_columns(left_join(seats, prices, SCHOOL_YEAR_KEY), **amount_exprs)


def compute_seat_spending(allocated: DataFrame) -> DataFrame:
    """Compute each seat's total spending from its allocated measures and teacher pay.

    ``total_expense_c`` includes depreciation; ``all_cd`` includes capital outlay instead.
    """
    total_expr = "reported_expense + coalesce(a_wgtc, 0D)"
    spending = derive_columns(
        allocated,
        teacher_pay="a_wgtc",
        total_expense_c=total_expr,
        all_cd=f"{total_expr} + net_capital",
    )
    return spending.drop("reported_expense", "net_capital")


def with_group_totals(spending: DataFrame) -> DataFrame:
    """Add student-year and class totals to each seat. ``spending`` is scanned three times."""
    student_totals = aggregate(
        spending, STUDENT_YEAR_KEY, total_expense_s="sum(total_expense_c)"
    )
    class_totals = aggregate(
        spending,
        CLASS_KEY,
        teacher_pay_c="coalesce(sum(teacher_pay), 0D)",
        total_wgt="coalesce(sum(graded_wgt), 0D)",
    )
    return lookup_join(
        lookup_join(spending, class_totals, CLASS_KEY), student_totals, STUDENT_YEAR_KEY
    )


def build_category_rates(rates: DataFrame, subcodes: Sequence[str]) -> DataFrame:
    """Return one row per school with arrays of rates (``prices``) and rule IDs (``rules``) in ``subcodes`` order."""
    indexed_rates = derive_columns(
        rates, position=f"int(array_position({string_array(subcodes)}, subcode)) - 1"
    )
    return _aggregate_rate_arrays(
        indexed_rates.filter("position >= 0"),
        "position",
        {"prices": "sum(rate)", "rules": "max(rule)"},
    )


def category_amount_exprs(
    subcodes: Sequence[str], local_subcodes: Collection[str], rulebook: RuleBook
) -> dict[str, str]:
    """Build SQL expressions for a seat's amount in each category, using the ``build_category_rates`` columns.

    The rules of ``local_subcodes`` vary by district.
    """
    return {
        subcode: (
            rule_cost_expr(f"get(rules, {position})", f"get(prices, {position})")
            if subcode in local_subcodes
            else rulebook.category_cost(subcode, f"get(prices, {position})")
        )
        for position, subcode in enumerate(subcodes)
    }


def build_reporting_measures(category_names: Sequence[str]) -> dict[str, str]:
    """Build one measure per reporting category, aliased by position as names may not be valid SQL identifiers."""
    return {
        f"reporting_{index}": f"IF(tc_name = {literal(name)}, rate, 0)"
        for index, name in enumerate(category_names)
    }


def parent_categories(
    rates: DataFrame, seats: DataFrame, category_names: Sequence[str]
) -> DataFrame:
    """Return each student's yearly ``amount`` in each given reporting category, or 0 if nothing was allocated.

    Categories are aggregated in wide format, so only one row per student is shuffled, and none for a student whose
    seats are all in one block.
    """
    rate_aggs = {
        alias: f"sum({measure})"
        for alias, measure in build_reporting_measures(category_names).items()
    }
    rule_rates = materialize(
        aggregate(rates, SCHOOL_RULE_KEY, pools="count(*)", **rate_aggs), "prices"
    )
    sum_exprs = ", ".join(f"coalesce(sum(weight * {alias}), 0D)" for alias in rate_aggs)
    rule_rates = (
        replicate_to_blocks(rule_rates, seats, SCHOOL_YEAR_KEY)
        if BLOCK in seats.columns
        else rule_rates
    )

    def sum_amounts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        with_rates = left_join(explode_matched_rules(df), rule_rates, SCHOOL_RULE_KEY)
        return aggregate(
            with_rates, keys, amounts=f"CAST(array({sum_exprs}) AS ARRAY<DOUBLE>)"
        ).drop(BLOCK)

    if BLOCK in seats.columns:
        single_block, multi_block = split_by_block_span(seats, STUDENT_YEAR_KEY)
        totals = union_by_name(
            sum_amounts(single_block, [BLOCK, *STUDENT_YEAR_KEY]),
            sum_amounts(multi_block, STUDENT_YEAR_KEY),
        )
    else:
        totals = sum_amounts(seats, STUDENT_YEAR_KEY)
    exploded = totals.selectExpr(
        *STUDENT_YEAR_KEY, "posexplode(amounts) AS (position, amount)"
    )
    return exploded.selectExpr(
        *STUDENT_YEAR_KEY,
        f"{string_array(category_names)}[position] AS tc_name",
        "amount",
    )


def _aggregate_rate_arrays(
    rates: DataFrame, index_column: str, agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Materialize one row per school with an array per aggregate, zero-filled up to its highest ``index_column``."""
    per_index = aggregate(rates, [*SCHOOL_YEAR_KEY, index_column], **agg_exprs)
    map_exprs = {
        name: f"map_from_entries(collect_list(struct({index_column}, {name})))"
        for name in agg_exprs
    }
    array_exprs = [
        f"transform(sequence(0, last_slot), i -> coalesce({name}[i], 0)) AS {name}"
        for name in map_exprs
    ]
    per_school = aggregate(
        per_index, SCHOOL_YEAR_KEY, last_slot=f"max({index_column})", **map_exprs
    )
    return materialize(per_school.selectExpr(*SCHOOL_YEAR_KEY, *array_exprs), "prices")
