"""Sparse representation of the allocation rules that each seat matches.

Many categories share a rule, and a seat matches only about a tenth of all rules. So instead of one
weight column per category, each seat stores short arrays of matched rule IDs, one array per weight
type. Rule IDs are only meaningful within the seat's district.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from perpupil.operators.groups import derive_columns
from perpupil.operators.predicate_index import COMPARISONS
from perpupil.sources import schemas
from perpupil.students.services import SERVICE_COLUMNS

# SQL expression for a matching seat's weight, keyed by the category's weight_by.
WEIGHT_EXPRS = {"wgt": "graded_wgt", "meal_count": "meal_count", "one": "1D"}
RULE_LIST_COLUMNS = [f"rules_by_{weight_by}" for weight_by in WEIGHT_EXPRS]
RULE_COLUMNS = [*RULE_LIST_COLUMNS, "graded_wgt", "meal_count"]
RULE_OPS = ["filled", "in", "contains", *COMPARISONS]


@cache
def testable_fields() -> dict[str, str]:
    """Return the columns that rule predicates may reference, mapped to their data types."""
    class_columns = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schemas.CLASS_FILE)
    }
    return class_columns | SERVICE_COLUMNS


def explode_matched_rules(seats: DataFrame) -> DataFrame:
    """Explode each seat into one row per matched ``rule`` with its ``weight``, plus one row with a null rule."""
    cumulative_sizes = accumulate(
        (f"size({column})" for column in RULE_LIST_COLUMNS), "{} + {}".format
    )
    end_offsets = {
        f"_{weight_by}_end": end
        for weight_by, end in zip(WEIGHT_EXPRS, cumulative_sizes)
    }
    rules_expr = " || ".join([*RULE_LIST_COLUMNS, "array(NULL)"])
    exploded = derive_columns(seats, **end_offsets).selectExpr(
        "*", f"posexplode({rules_expr}) AS (_place, rule)"
    )
    when_clauses = " ".join(
        f"WHEN _place < {end} THEN {weight}"
        for end, weight in zip(end_offsets, WEIGHT_EXPRS.values())
    )
    return derive_columns(exploded, weight=f"CASE {when_clauses} END").drop(
        "_place", *end_offsets
    )


def total_cost_expr(rate_array: str) -> str:
    """Build SQL that sums weight times rate over a seat's rules. The rule-indexed array may omit trailing zero rates."""
    rate_expr = f"coalesce(get({rate_array}, rule), 0D)"
    return " + ".join(
        f"coalesce({weight} * aggregate({column}, 0D, (total, rule) -> total + {rate_expr}), 0D)"
        for column, weight in zip(RULE_LIST_COLUMNS, WEIGHT_EXPRS.values())
    )


def rule_cost_expr(
    rule: str, rate: str, weight_types: Iterable[str] = tuple(WEIGHT_EXPRS)
) -> str:
    """Build SQL for ``rate`` times the seat's weight, or 0 unless it matches ``rule`` under one of ``weight_types``."""
    expr = "0D"
    for weight_by in weight_types:
        expr = f"IF({rate} != 0 AND array_contains(rules_by_{weight_by}, {rule}), {rate} * {WEIGHT_EXPRS[weight_by]}, {expr})"
    return expr
