"""Data quality checks for the allocation: rule coverage, reconciliation and per-student distributions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from perpupil.buckets import materialize_buckets
from perpupil.classes.weights import SCHOOL_YEAR_KEY
from perpupil.expenses import codebook as codes
from perpupil.expenses.explainers import CATEGORY_KEY
from perpupil.functions.money import (
    ZERO_MONEY,
    amounts_reconcile,
    money_sum,
    money_sum_or_zero,
)
from perpupil.functions.text import sql_literals, is_in, string_array
from perpupil.operators.groups import (
    BLOCK,
    aggregate,
    derive_columns,
    lookup_join,
    flag_membership,
    union_by_name,
)
from perpupil.operators.statistics import exact_median
from perpupil.scratch import materialize
from perpupil.students.allocation import SCHOOL_RULE_KEY, join_school_rates
from perpupil.students.rules import RuleBook


def check_rule_coverage(
    matrix: DataFrame, seats: DataFrame, rulebook: RuleBook
) -> DataFrame:
    """Find categories with spending but no rule, or a rule but no spending, in each district that has seats."""
    categories_with_rules = (
        rulebook.categories_in(seats).filter("ruled").select(*CATEGORY_KEY, "ruled")
    )
    coverage = aggregate(
        union_by_name(
            _filter_to_seat_year_range(matrix, "fiscal_year", seats),
            categories_with_rules,
        ),
        CATEGORY_KEY,
        problem="CASE WHEN count(ruled) = 0 THEN 'no_rule' WHEN count(total) = 0 THEN 'no_money' END",
        total=money_sum_or_zero("total"),
    )
    return coverage.filter("problem IS NOT NULL")


def find_unallocated_money(pools: DataFrame, seats: DataFrame) -> DataFrame:
    """Return pools that have a rule but were not allocated to any student, with the ``gap`` in whole currency units."""
    pools_with_rules = pools.filter("ruled")
    gaps = derive_columns(
        pools_with_rules,
        gap="CAST(rint(double(money) - coalesce(rate * weight_total, 0D)) AS BIGINT)",
    )
    unallocated = _filter_to_seat_year_range(
        gaps.filter("gap != 0"), "school_year", seats
    )
    return unallocated.select(
        "district_id",
        "school_year",
        "scope",
        "school_number",
        "subcode",
        "money",
        "gap",
    )


def grand_totals(spending: DataFrame, matrix: DataFrame, seats: DataFrame) -> DataFrame:
    """Reconcile each district's matrix total with seat allocations excluding teacher pay, with and without capital."""
    bases = {
        "without_capital": (
            "total_expense_c",
            [codes.CAPITAL_OUTLAY, codes.OUTSIDE_SCHOOL_AGE],
        ),
        "with_capital": ("all_cd", [codes.DEPRECIATION, codes.OUTSIDE_SCHOOL_AGE]),
    }
    matrix_totals = aggregate(
        _filter_to_seat_year_range(matrix, "fiscal_year", seats),
        ["district_id"],
        **{
            f"booked_{basis}": money_sum("total", f"NOT {is_in('subcode', excluded)}")
            for basis, (_, excluded) in bases.items()
        },
    )
    allocated_totals = aggregate(
        spending,
        ["district_id"],
        **{
            basis: f"sum({total_column} - coalesce(teacher_pay, 0D))"
            for basis, (total_column, _) in bases.items()
        },
    )
    stack_args = ", ".join(
        f"'{basis}', coalesce(booked_{basis}, {ZERO_MONEY}), {basis}" for basis in bases
    )
    comparison = allocated_totals.join(matrix_totals, "district_id", "left").selectExpr(
        "district_id",
        f"stack({len(bases)}, {stack_args}) AS (basis, matrix_total, allocated)",
    )
    return derive_columns(
        comparison, passed=amounts_reconcile("matrix_total", "allocated")
    )


def weight_spread(student_weights: DataFrame) -> DataFrame:
    """Compute the ``lowest``, ``highest``, ``mean`` and ``median`` weight over all ``students``, per school and rule.

    ``student_weights`` has one null-rule row per student, which is used to count enrolment.
    Students who do not match a rule have weight 0 and are represented by a count, not by individual rows.
    If there is a ``BLOCK`` column, each school must be contained in a single block, and no shuffle is needed.
    """
    has_blocks = BLOCK in student_weights.columns
    keys = [BLOCK] * has_blocks + SCHOOL_RULE_KEY
    weight_values = student_weights.withColumnRenamed("weight_total", "value")
    histogram = aggregate(weight_values, [*keys, "value"], copies="count(*)")
    full_histogram = (
        _with_zero_weight_students_in_blocks(histogram)
        if has_blocks
        else _with_zero_weight_students(histogram)
    )
    stats = aggregate(
        full_histogram,
        keys,
        students="sum(copies)",
        lowest="min(value)",
        highest="max(value)",
        mean="sum(value * copies) / sum(copies)",
    )
    return materialize(
        stats.join(exact_median(full_histogram, keys).hint("merge"), keys).drop(BLOCK),
        "spread",
    )


def _with_zero_weight_students(histogram: DataFrame) -> DataFrame:
    histogram = materialize(histogram, "weights")
    enrolment = histogram.filter("rule IS NULL").selectExpr(
        *SCHOOL_YEAR_KEY, "copies AS students"
    )
    matched = histogram.filter("rule IS NOT NULL")
    match_counts = aggregate(matched, SCHOOL_RULE_KEY, claimants="sum(copies)").join(
        enrolment, SCHOOL_YEAR_KEY
    )
    unmatched = match_counts.selectExpr(
        *SCHOOL_RULE_KEY, "0D AS value", "students - claimants AS copies"
    ).filter("copies > 0")
    return union_by_name(matched, unmatched)


def _with_zero_weight_students_in_blocks(histogram: DataFrame) -> DataFrame:
    """Emit the count of unmatched students from each rule's first row, since a union would lose the block partitioning."""
    school_partition = f"PARTITION BY {BLOCK}, {', '.join(SCHOOL_YEAR_KEY)}"
    with_enrolment = derive_columns(
        histogram,
        students=f"sum(IF(rule IS NULL, copies, 0)) OVER ({school_partition})",
    )
    rule_window = f"OVER ({school_partition}, rule)"
    matched = derive_columns(
        with_enrolment.filter("rule IS NOT NULL"),
        others=f"IF(value = min(value) {rule_window}, students - sum(copies) {rule_window}, 0)",
    )
    full_histogram = matched.selectExpr(
        BLOCK,
        *SCHOOL_RULE_KEY,
        "stack(2, value, copies, 0D, others) AS (value, copies)",
    )
    return materialize_buckets(full_histogram.filter("copies > 0"), BLOCK, "weights")


def compute_category_distribution(
    weight_stats: DataFrame, pools: DataFrame
) -> DataFrame:
    """Compute the maximum, mean and median amount per student for every category allocated at a school.

    A category has the same rate for all students in a school, so these are the weight statistics scaled by that rate.
    """
    stat_columns = ["students", "lowest", "highest", "mean", "median"]
    rates = join_school_rates(pools, weight_stats.filter("lowest != 0 OR highest != 0"))
    # Adding 0 normalizes the -0.0 produced by zero-weight students in a negative pool to 0.0.
    return aggregate(
        rates, [*SCHOOL_YEAR_KEY, "subcode", *stat_columns], rate="sum(rate)"
    ).selectExpr(
        *SCHOOL_YEAR_KEY,
        "subcode",
        "students",
        "greatest(rate * lowest, rate * highest) + 0D AS max_amount",
        "rate * mean + 0D AS mean_amount",
        "rate * median + 0D AS median_amount",
    )


def compute_control_totals(
    lines: DataFrame,
    fields: Sequence[str],
    subcodes: Sequence[str],
    districts: DataFrame,
) -> DataFrame:
    """Compute the row count and column total per exported district and category from ``read_export_lines`` output."""
    return _summarize_money_columns(lines, fields, subcodes, districts).select(
        "lea_code", "subcode", "exported_rows", "amount"
    )


def build_padding_report(
    lines: DataFrame,
    fields: Sequence[str],
    column_sources: Mapping[str, str],
    used_categories: DataFrame,
    districts: DataFrame,
) -> DataFrame:
    """Report each money column's position, source list, ``padded`` flag and ``zero_rows`` per exported district.

    ``column_sources`` maps each column to the list it comes from. A column is padded unless it comes from the
    district list and its category is in ``used_categories`` for that district.
    """
    money_columns = [name for name in fields if name in column_sources]
    position_expr = f"int(array_position({string_array(money_columns)}, subcode))"
    report = derive_columns(
        flag_membership(
            _summarize_money_columns(lines, fields, money_columns, districts),
            used_categories,
            CATEGORY_KEY,
            "in_use",
        ),
        column_no=position_expr,
        listed_in=f"get({string_array(map(column_sources.get, money_columns))}, {position_expr} - 1)",
    )
    padded_expr = "listed_in != 'district' OR NOT in_use AS padded"
    return report.selectExpr(
        "lea_code", "subcode", "column_no", "listed_in", padded_expr, "zero_rows"
    )


def find_categories_in_use(pools: DataFrame, seats: DataFrame) -> DataFrame:
    """Return each district's categories that have both a rule and spending within its range of years with seats."""
    return (
        _filter_to_seat_year_range(pools.filter("ruled"), "school_year", seats)
        .select(*CATEGORY_KEY)
        .distinct()
    )


def _summarize_money_columns(
    lines: DataFrame,
    fields: Sequence[str],
    subcodes: Sequence[str],
    districts: DataFrame,
) -> DataFrame:
    """Compute ``exported_rows``, ``zero_rows`` and the total ``amount`` per district and category.

    Amount fields follow all text fields, so their offsets from the end of a line are unaffected by pipes or line
    breaks embedded in the text. If ``fields`` has a text field after an amount, a malformed line raises an error.
    Most cells are zero, so only nonzero cells are parsed and summed. A sentinel cell is appended to count the lines.
    """
    end_offsets = {
        subcode: fields.index(subcode) - len(fields)
        for subcode in subcodes
        if subcode in fields
    }
    tail_width = -min(end_offsets.values(), default=0)
    if tail_width == len(end_offsets):
        delimiter_count = "octet_length(line) - octet_length(replace(line, '|'))"
        valid_lines = lines.filter(
            f"{delimiter_count} >= {min(tail_width, len(fields) - 1)}"
        )
    else:
        valid_lines = lines.filter(
            f"IF(size(cells) = {len(fields)}, true, raise_error('Broken export line.') IS NULL)"
        )
    positions = [tail_width + offset for offset in end_offsets.values()]
    tail_expr = f"slice(cells, {-max(tail_width, 1)}, {tail_width}) || array('1')"
    cells = valid_lines.selectExpr(
        "district", f"posexplode({tail_expr}) AS (place, cell)"
    )
    nonzero_cells = cells.filter(
        f"cell != '0.0' AND {is_in('place', [*positions, tail_width])}"
    )
    column_totals = aggregate(
        nonzero_cells,
        ["district", "place"],
        sums="struct(count(*) AS cells, sum(double(cell)) AS amount)",
    )
    district_totals = aggregate(
        column_totals,
        ["district"],
        sums="map_from_entries(collect_list(struct(place, sums)))",
    )
    joined = district_totals.join(
        derive_columns(
            districts, district="lower(district_code)", lea_code="district_code"
        ),
        "district",
    )
    exploded = joined.selectExpr(
        "*", f"posexplode({string_array(end_offsets)}) AS (column_no, subcode)"
    )
    return derive_columns(
        exploded,
        own=f"sums[CAST(array({sql_literals(positions)}) AS ARRAY<INT>)[column_no]]",
    ).selectExpr(
        *CATEGORY_KEY,
        "lea_code",
        f"sums[{tail_width}].cells AS exported_rows",
        f"sums[{tail_width}].cells - coalesce(own.cells, 0) AS zero_rows",
        "coalesce(own.amount, 0D) AS amount",
    )


def _filter_to_seat_year_range(
    df: DataFrame, year_column: str, seats: DataFrame
) -> DataFrame:
    """Filter to rows between their district's first and last year with seats, inclusive."""
    year_ranges = aggregate(
        seats,
        ["district_id"],
        first_year="min(school_year)",
        last_year="max(school_year)",
    )
    return lookup_join(df, year_ranges, ["district_id"]).filter(
        f"{year_column} BETWEEN first_year AND last_year"
    )
