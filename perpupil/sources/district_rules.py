"""Ordered, district-specific rules for corrections that need more than equality conditions.

Each row of the optional table ``district_rules`` applies at one ``point`` and assigns ``set_values`` to the
district's rows that satisfy all its ``tests``. At each point, only the first matching rule by ``row_no`` is
applied to a row. See :mod:`perpupil.operators.predicate_index` for the supported predicates.

Rules are applied with joins, so there is no limit on their number. Only the names of the columns that they
match on and set are collected to the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame

from perpupil.errors import InputError
from perpupil.functions.accounts import is_digits
from perpupil.functions.text import is_in
from perpupil.operators.groups import (
    derive_columns,
    collect_distinct_names,
    apply_overrides,
    union_by_name,
)
from perpupil.operators.predicate_index import COMPARISONS, PredicateIndex

_IS_VALID_CONDITION = f"""test.field IS NOT NULL AND CASE
    WHEN test.op IN ('null', 'filled') THEN true
    WHEN test.op IN ('in', 'prefix', 'contains', 'matches') THEN size(test.args) > 0
    WHEN test.op = 'between' THEN size(test.args) = 2 AND forall(test.args, arg -> {is_digits("arg", "{1,18}")})
    WHEN {is_in("test.op", COMPARISONS)} THEN try_cast(get(test.args, 0) AS DOUBLE) IS NOT NULL
END"""


class DistrictRules:
    """Validates a rules table and applies its rules by correction point."""

    def __init__(self, table: DataFrame | None = None) -> None:
        self._table = table
        self._tested: dict[str, set[str]] = defaultdict(set)
        self._targets: dict[str, set[str]] = {}
        if table is None:
            return
        conditions_df = table.selectExpr("point", "explode(tests) AS test")
        column_usage_df = union_by_name(
            conditions_df.selectExpr(
                "point",
                "test.field",
                f"IF({_IS_VALID_CONDITION}, NULL, to_json(array(test))) AS fault",
            ),
            table.selectExpr("point", "explode(map_keys(set_values)) AS target"),
        )
        for point, field, invalid_condition, target in collect_distinct_names(
            column_usage_df
        ):
            if invalid_condition:
                raise InputError(f"A rule cannot test {invalid_condition}.")
            if target is None:
                self._tested[point].add(field)
            else:
                self._targets.setdefault(point, set()).add(target)

    def __contains__(self, point: str) -> bool:
        return point in self._targets

    def uses(self) -> Iterator[tuple[str, set[str], set[str]]]:
        """Yield ``(point, match columns, target columns)`` for each point that has rules."""
        for point in {*self._tested, *self._targets}:
            yield point, self._tested[point], self._targets.get(point, set())

    def apply(self, point: str, df: DataFrame, note: str | None = None) -> DataFrame:
        """Apply the point's first matching rule to each row, recording its ``row_no`` in the ``note`` column if given."""
        outcome_expr = "struct(row_no, map_entries(set_values) AS settings) AS outcome"
        rules_df = self._table.filter(self._table.point == point).selectExpr(
            "district_id", "tests", outcome_expr
        )
        matched_df = PredicateIndex(rules_df, self._tested[point]).attach(
            df,
            _rule_no="min(outcome).row_no",
            _settings="map_from_entries(min(outcome).settings)",
        )
        annotated_df = (
            derive_columns(matched_df, **{note: "_rule_no"}) if note else matched_df
        )
        return apply_overrides(
            annotated_df, "_settings", sorted(self._targets[point])
        ).drop("_rule_no", "_settings")
