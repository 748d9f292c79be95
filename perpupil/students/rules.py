"""Allocation rules that determine which seats share a category's spending, and with what weight.

Rules are stored as data. The statewide rules in ``spending_categories`` are few and apply to every seat, so they
are collected to the driver and compiled to SQL expressions. District-specific rules stay in DataFrames; see
:mod:`perpupil.students.local_rules`.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from perpupil.expenses.matrix import MAX_CATEGORIES
from perpupil.functions.text import literal, sql_literals, is_in, string_array
from perpupil.operators.groups import (
    derive_columns,
    lookup_join,
    collect_with_limit,
    union_by_name,
)
from perpupil.operators.long_expressions import split_generated_code
from perpupil.operators.predicate_index import COMPARISONS
from perpupil.students.claims import WEIGHT_EXPRS, rule_cost_expr, testable_fields
from perpupil.students.local_rules import LocalRules
from perpupil.students.services import SERVICE_COLUMNS

_CATEGORY_KEY = ["district_id", "subcode"]
_CANONICAL_INTEGER_PATTERN = re.compile(r"0|-?[1-9][0-9]{0,17}")
_EMPTY_RULES_EXPR = "CAST(array() AS ARRAY<INT>)"
_BITS_PER_COLUMN = 63


class Rule(NamedTuple):
    """A compiled rule: its weight type, its SQL predicate, and whether the predicate uses a service column."""

    weight_by: str
    condition: str
    on_services: bool


class RuleBook:
    """The distinct statewide rules, numbered from 0 and compiled to SQL over seats, plus any district rules.

    Attributes:
        subcodes: the sorted statewide category codes.
        reporting_names: the broad reporting categories that they roll up to.
        local: the district-specific rules, or None if no district category table was given.
        tested_with_services: the columns referenced by statewide rules that use a service column.
        bit_columns: the bitmask columns in which ``with_class_rules`` records the rules that a seat matches.
    """

    def __init__(
        self, categories: DataFrame, district_categories: DataFrame | None = None
    ) -> None:
        """Compile the rules. Conditions on anything but class file or service columns evaluate to false."""
        self._categories = categories
        definitions = categories.select(
            "subcode", "tc_name", "weight_by", "weight_rule"
        )
        category_rows = collect_with_limit(
            definitions, MAX_CATEGORIES, "statewide categories"
        )
        rule_rows = [row for row in category_rows if row.weight_rule]
        rules = {
            row.subcode: _compile_rule(row, testable_fields())
            for row in rule_rows
            if row.weight_by in WEIGHT_EXPRS
        }
        self._rules = sorted(set(rules.values()))
        self._numbers = {
            subcode: self._rules.index(rule) for subcode, rule in rules.items()
        }
        self._ruled = [row.subcode for row in rule_rows]
        service_rule_rows = [
            row
            for row in rule_rows
            if row.weight_by in WEIGHT_EXPRS and rules[row.subcode].on_services
        ]
        self.tested_with_services = {
            predicate.field
            for row in service_rule_rows
            for predicate in row.weight_rule
            if predicate is not None
        }
        self.bit_columns = sorted(
            {
                _locate_rule_bit(rule_id)[0]
                for rule_id, rule in enumerate(self._rules)
                if not rule.on_services
            }
        )
        self.subcodes = sorted({row.subcode for row in category_rows})
        self.reporting_names = sorted({row.tc_name for row in category_rows} - {None})
        self.local = (
            None
            if district_categories is None
            else LocalRules(district_categories, len(self._rules))
        )

    def with_class_rules(self, seats: DataFrame) -> DataFrame:
        """Evaluate the statewide rules that depend only on the class file and store the matches in bitmask columns.

        This covers nearly all rules, so the many columns they reference need not be carried through any join.
        Bitmasks are much cheaper than arrays to shuffle, sort and store.
        """
        bit_exprs = defaultdict(list)
        for rule_id, rule in enumerate(self._rules):
            column, mask = _locate_rule_bit(rule_id)
            if not rule.on_services:
                bit_exprs[column].append(f"IF({rule.condition}, {mask}, 0L)")
        flagged_df = derive_columns(
            seats, **{column: " | ".join(exprs) for column, exprs in bit_exprs.items()}
        )
        return split_generated_code(flagged_df, "grade_level")

    def with_service_rules(self, seats: DataFrame) -> DataFrame:
        """Add ``rules_by_<weight>`` arrays of all statewide rules that each seat matches.

        The seats must already have weight and service columns. An array is empty if its weight is null.
        """
        array_exprs = {
            f"rules_by_{weight_by}": f"IF({weight} IS NULL, {_EMPTY_RULES_EXPR}, {self._met(weight_by)})"
            for weight_by, weight in WEIGHT_EXPRS.items()
        }
        matched_df = derive_columns(
            derive_columns(seats, graded_wgt="IF(grade_level IS NULL, NULL, wgt)"),
            **array_exprs,
        )
        return split_generated_code(matched_df.drop(*self.bit_columns), "meal_count")

    def describe(self, df: DataFrame) -> DataFrame:
        """Add the category attributes for each row's ``subcode``, preferring the district's own definition.

        Adds ``tc_name``, ``course_subject``, ``ruled`` (the category has a rule, even if no seat can match it),
        ``rule`` (the rule id) and ``local`` (the definition is district-specific).
        """
        rule_ids_expr = (
            f"CAST(array({sql_literals(self._numbers.values())}) AS ARRAY<INT>)"
        )
        enriched_df = derive_columns(
            lookup_join(
                df,
                self._categories.select("subcode", "tc_name", "course_subject"),
                ["subcode"],
            ),
            ruled=f"{is_in('subcode', self._ruled)} AND subcode IS NOT NULL",
            rule=f"map_from_arrays({string_array(self._numbers)}, {rule_ids_expr})[subcode]",
            local="false",
        )
        if self.local is None:
            return enriched_df
        attribute_columns = ["tc_name", "course_subject", "ruled", "rule"]
        local_df = self.local.entries.selectExpr(
            *_CATEGORY_KEY, f"struct({', '.join(attribute_columns)}) AS own"
        )
        overrides = {
            name: f"IF(own IS NULL, {name}, own.{name})" for name in attribute_columns
        }
        return derive_columns(
            lookup_join(enriched_df, local_df, _CATEGORY_KEY),
            **overrides,
            local="own IS NOT NULL",
        ).drop("own")

    def categories_in(self, df: DataFrame) -> DataFrame:
        """Return every category, with its attributes, for each district in ``df``."""
        districts = df.select("district_id").distinct()
        category_keys = districts.selectExpr(
            "*", f"explode({string_array(self.subcodes)}) AS subcode"
        )
        if self.local is not None:
            local_df = self.local.entries.join(districts, "district_id", "left_semi")
            category_keys = union_by_name(
                category_keys, local_df.select(*_CATEGORY_KEY)
            ).distinct()
        return self.describe(category_keys)

    def category_cost(self, subcode: str, price: str) -> str:
        """Return SQL for a seat's weight in a statewide category times ``price``, or 0 if it does not qualify."""
        rule_id = self._numbers.get(subcode)
        return (
            "0D"
            if rule_id is None
            else rule_cost_expr(str(rule_id), price, [self._rules[rule_id].weight_by])
        )

    def _met(self, weight_by: str) -> str:
        rules = [
            (rule_id, rule)
            for rule_id, rule in enumerate(self._rules)
            if rule.weight_by == weight_by
        ]
        bit_conditions = {
            rule_id: "({} & {}) != 0".format(*_locate_rule_bit(rule_id))
            for rule_id, rule in rules
            if not rule.on_services
        }
        service_conditions = {
            rule_id: rule.condition for rule_id, rule in rules if rule.on_services
        }
        id_exprs = [
            f"IF({condition}, {rule_id}, -1)"
            for rule_id, condition in (bit_conditions | service_conditions).items()
        ]
        return (
            f"array_remove(array({', '.join(id_exprs)}), -1)"
            if id_exprs
            else _EMPTY_RULES_EXPR
        )


def _locate_rule_bit(rule_id: int) -> tuple[str, str]:
    """Return the name of the column that holds a rule's bit, and its mask as a SQL literal."""
    column_index, bit_index = divmod(rule_id, _BITS_PER_COLUMN)
    return f"_rules_met_{column_index}", f"{1 << bit_index}L"


def _compile_rule(category: Row, field_types: Mapping[str, str]) -> Rule:
    """Compile a category's rule to SQL, combining predicates with AND and alternatives with OR."""
    predicates = [
        predicate for predicate in category.weight_rule if predicate is not None
    ]
    alternatives = defaultdict(list)
    for predicate in predicates:
        alternatives[predicate.alt].append(
            _compile_condition(predicate, field_types[predicate.field])
            if predicate.field in field_types
            else "false"
        )
    condition = (
        " OR ".join(
            sorted(
                " AND ".join(sorted(conjuncts)) for conjuncts in alternatives.values()
            )
        )
        or "false"
    )
    return Rule(
        category.weight_by,
        condition,
        any(predicate.field in SERVICE_COLUMNS for predicate in predicates),
    )


def _compile_condition(predicate: Row, field_type: str) -> str:
    field = predicate.field
    args = predicate.args or []
    if predicate.op == "filled":
        return f"{field} IS NOT NULL"
    if predicate.op == "in" and args:
        return _text_equality_expr(field, field_type, args)
    if predicate.op == "contains" and args:
        return (
            "("
            + " OR ".join(
                f"contains(CAST({field} AS STRING), {literal(substring)})"
                for substring in args
            )
            + ")"
        )
    if predicate.op in COMPARISONS and args:
        return f"try_cast({field} AS DOUBLE) {COMPARISONS[predicate.op]} try_cast({literal(args[0])} AS DOUBLE)"
    return "false"


def _text_equality_expr(
    field: str, field_type: str, values: Iterable[str | None]
) -> str:
    """Build a string IN predicate, comparing integers numerically where equivalent to avoid a cast on every row."""
    if field_type in ("int", "bigint") and all(
        _CANONICAL_INTEGER_PATTERN.fullmatch(value or "") for value in values
    ):
        return is_in(field, map(int, values))
    return is_in(f"CAST({field} AS STRING)", values)
