"""Load district-defined categories and match seats against their rules.

Each row of the optional ``district_categories`` table overrides or adds a category within one district.
The number of these rules grows with the number of districts, so unlike state rules they are kept as rows:
each OR branch of a rule is a clause in a predicate index. District rule IDs start after the state's and are
reused across districts, so the length of a school's rate array depends only on its own district's rules.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from perpupil.functions.text import is_in
from perpupil.operators.groups import aggregate, derive_columns, collect_distinct_names
from perpupil.operators.predicate_index import PredicateIndex
from perpupil.scratch import materialize
from perpupil.students.claims import RULE_OPS, WEIGHT_EXPRS, testable_fields


class LocalRules:
    """District-defined categories, with rule IDs starting at ``first_rule_id``.

    Attributes:
        entries: one row per district and subcode, with the category's ``tc_name``, ``course_subject``, ``ruled``
            flag and ``rule`` ID. As with all manually maintained sheets, deduplication keeps the last row.
    """

    def __init__(self, district_categories: DataFrame, first_rule_id: int) -> None:
        key = ["district_id", "subcode"]
        latest_expr = (
            "max(struct(row_no, tc_name, course_subject, weight_by, weight_rule))"
        )
        deduplicated = aggregate(
            district_categories.dropna(subset=key), key, entry=latest_expr
        )
        entries = deduplicated.selectExpr(
            *key, "entry.*", "coalesce(size(entry.weight_rule) > 0, false) AS ruled"
        )
        offset_expr = "dense_rank() OVER (PARTITION BY district_id ORDER BY weight_by, weight_rule) - 1"
        rule_id_expr = f"IF(ruled AND {is_in('weight_by', WEIGHT_EXPRS)}, {first_rule_id} + {offset_expr}, NULL)"
        self.entries = materialize(
            derive_columns(entries, rule=rule_id_expr), "local-categories"
        )

    @cached_property
    def index(self) -> PredicateIndex:
        """Predicate index of the rules' OR branches, excluding those that use an unknown field or operator."""
        rules = self.entries.filter("rule IS NOT NULL").selectExpr(
            "district_id",
            "struct(weight_by, rule) AS outcome",
            "array_compact(weight_rule) AS tests",
        )
        branches = rules.distinct().selectExpr(
            "*", "explode(array_distinct(tests.alt)) AS alt"
        )
        is_supported = (
            f"{is_in('test.field', testable_fields())} AND {is_in('test.op', RULE_OPS)}"
        )
        clauses = derive_columns(
            branches, tests="filter(tests, test -> test.alt <=> alt)"
        )
        clauses = clauses.filter(f"forall(tests, test -> {is_supported})")
        return PredicateIndex(
            clauses,
            (
                field
                for (field,) in collect_distinct_names(
                    clauses.selectExpr("explode(tests.field)")
                )
            ),
        )

    def with_own_rules(
        self, seats: DataFrame, source: DataFrame | None = None
    ) -> DataFrame:
        """Append each seat's matched district rules to its arrays of matched state rules.

        If the seats were materialized with the predicate columns at an earlier step, pass that DataFrame as
        ``source`` to read the values from there.
        """
        agg_template = "sort_array(collect_set(outcome.rule) FILTER (WHERE outcome.weight_by = '{}'))"
        local_rule_aggs = {f"own_{by}": agg_template.format(by) for by in WEIGHT_EXPRS}
        merge_exprs = {
            f"rules_by_{by}": f"IF({weight} IS NULL OR own_{by} IS NULL, rules_by_{by}, rules_by_{by} || own_{by})"
            for by, weight in WEIGHT_EXPRS.items()
        }
        return derive_columns(
            self.index.attach(seats, source, **local_rule_aggs), **merge_exprs
        ).drop(*local_rule_aggs)
