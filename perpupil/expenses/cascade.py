"""Apply the categorisation rules in order and build the lookup tables they need.

Expenses are processed in a single pass. The reference tables are small, and the rules that cover all of
an employee's pay share one roles lookup, so the expenses are shuffled at most once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from enum import IntEnum, auto
from functools import cached_property
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from perpupil.expenses import codebook as codes
from perpupil.expenses import rules
from perpupil.expenses.defaults import (
    resolve_chart,
    with_default_subcode,
    with_program_details,
)
from perpupil.expenses.rules import apply_rules
from perpupil.expenses.swap import payroll_to_expenses
from perpupil.functions.accounts import parse_program_number
from perpupil.functions.text import is_in, string_array
from perpupil.operators.groups import (
    aggregate,
    derive_columns,
    lookup_join,
    union_by_name,
)
from perpupil.operators.long_expressions import (
    split_generated_code,
    stop_filter_pushdown,
)
from perpupil.scratch import materialize
from perpupil.session import run_concurrently
from perpupil.sources.corrections import Corrections
from perpupil.sources.mappings import district_programs, sites

# Benefits are booked separately from the related salary. These keys group the two together: a position is
# all of an employee's pay at one site, and an assignment narrows that to one program and function.
POSITION_KEY = ["district_id", "name", "fiscal_year", "u_location"]
ASSIGNMENT_KEY = [*POSITION_KEY, "u_program", "u_function"]

# A sort-merge join sorts fastest when the first join key has high cardinality.
_POSITION_KEY_NAME_FIRST = ["name", "district_id", "fiscal_year", "u_location"]
_PROGRAM_KEY = ["district_id", "u_program"]
_PROGRAM_FUNCTION_STRUCT = "struct(u_program, u_function)"


class CascadeStep(IntEnum):
    """The steps of the cascade, in execution order."""

    DEFAULTS = auto()
    PROGRAM = auto()
    ROLE_AND_PLACE = auto()
    GENERAL_SALARIES = auto()
    GENERAL_PURCHASES = auto()
    ADMINISTRATION = auto()
    OVERRIDES = auto()


class ReferenceTables(NamedTuple):
    """Manually maintained mapping tables, deduplicated to one valid entry per code."""

    chart: DataFrame
    sites: DataFrame
    district_programs: DataFrame

    @classmethod
    def resolve(cls, chart: DataFrame, crosswalk: DataFrame) -> ReferenceTables:
        """Build the reference tables, materializing those that the cascade joins more than once."""
        site_lookup = sites(crosswalk, "u_location")
        materialized = run_concurrently(
            chart.sparkSession,
            lambda: resolve_chart(chart),
            lambda: materialize(site_lookup, "sites"),
        )
        return cls(*materialized, district_programs(chart))


@dataclass(eq=False)
class RuleCascade:
    """Categorises the expenses built from the given ``purchases`` and ``payroll``.

    Two lookups depend on all of a district's rows: the district-specific programs that apply, and the role of
    each employee on its payroll. Both are computed lazily and materialized.
    """

    purchases: DataFrame
    payroll: DataFrame
    sheets: ReferenceTables
    corrections: Corrections = field(default_factory=Corrections)

    def prepare(self, through: CascadeStep = CascadeStep.OVERRIDES) -> list[DataFrame]:
        """Eagerly materialize the lookup tables needed by the steps up to and including ``through``."""
        if through >= CascadeStep.ROLE_AND_PLACE:
            return [self._own_programs, self._roles]
        return [self._own_programs] if through >= CascadeStep.PROGRAM else []

    def categorise(
        self, expenses: DataFrame, through: CascadeStep = CascadeStep.OVERRIDES
    ) -> DataFrame:
        """Add each expense's ``subcode`` as of step ``through``, along with its account and site descriptions."""
        steps = {
            CascadeStep.DEFAULTS: self._defaults,
            CascadeStep.PROGRAM: self._by_program,
            CascadeStep.ROLE_AND_PLACE: self._by_role_and_place,
            CascadeStep.GENERAL_SALARIES: self._general_salaries,
            CascadeStep.GENERAL_PURCHASES: self._general_purchases,
            CascadeStep.ADMINISTRATION: self._administration,
            CascadeStep.OVERRIDES: self._overrides,
        }
        for step, apply_step in steps.items():
            if step <= through:
                expenses = apply_step(expenses)
        return stop_filter_pushdown(expenses, "subcode")

    def _defaults(self, df: DataFrame) -> DataFrame:
        """Add the default category and program description from the chart of accounts, keeping copies for audits."""
        df = with_default_subcode(df, self.sheets.chart)
        return derive_columns(df, default_subcode="subcode", default_p_desc="p_desc")

    def _by_program(self, df: DataFrame) -> DataFrame:
        """Categorise by program range, career program and the district's own chart of accounts."""
        df = apply_rules(
            derive_columns(df, program_no=parse_program_number()),
            rules.PROGRAM_RANGE_RULES,
            rules.CAREER_PROGRAM_RULES,
        )
        df = derive_columns(
            df.join(self._own_programs, _PROGRAM_KEY, "left"),
            subcode="coalesce(own_subcode, subcode)",
            p_desc="IF(own_program, own_desc, p_desc)",
        )
        df = df.drop("program_no", "own_subcode", "own_desc", "own_program")
        return self.corrections.apply("default_category", df)

    def _by_role_and_place(self, df: DataFrame) -> DataFrame:
        """Categorise all executive and principal pay, then apply site rules. Adds ``staff_subcode`` for other staff."""
        df = lookup_join(
            split_generated_code(df, "u_fund"), self._roles, _POSITION_KEY_NAME_FIRST
        )
        df = derive_columns(
            derive_columns(df, work=f"assignments[{_PROGRAM_FUNCTION_STRUCT}]"),
            principal="work.principal",
            staff_subcode="IF(executive OR work.principal, NULL, work.staff_subcode)",
        )
        return self._by_place(
            apply_rules(df, rules.ROLE_RULES).drop(
                "assignments", "work", "executive", "principal"
            )
        )

    def _by_place(self, df: DataFrame) -> DataFrame:
        """Categorise by site type and by single-purpose functions and funds."""
        df = df.join(self.sheets.sites, ["district_id", "u_location"], "left")
        df = apply_rules(
            df, rules.SITE_RULES, rules.SERVICE_FUNCTION_RULES, rules.FUND_RULES
        )
        return self.corrections.apply("local_category", df)

    def _general_salaries(self, df: DataFrame) -> DataFrame:
        """Recategorise general instruction by function. A staff salary's subcode applies to its whole assignment."""
        df = apply_rules(df, rules.GENERAL_FUNCTION_RULES)
        return derive_columns(df, subcode="coalesce(staff_subcode, subcode)").drop(
            "staff_subcode"
        )

    def _general_purchases(self, df: DataFrame) -> DataFrame:
        """Recategorise general instruction by object code and move supplies out of the grade band budgets."""
        return apply_rules(
            split_generated_code(df, "u_object"), rules.GENERAL_OBJECT_RULES
        )

    def _administration(self, df: DataFrame) -> DataFrame:
        """Recategorise support and administration expenses by object and function code."""
        return apply_rules(
            df, rules.SUPPORT_AND_ADMIN_RULES, rules.ADMIN_FUNCTION_RULES
        )

    def _overrides(self, df: DataFrame) -> DataFrame:
        """Apply the final override rules, which take precedence over all earlier steps."""
        df = apply_rules(
            df,
            rules.MAINTENANCE_SITE_RULES,
            rules.DEBT_AND_CAPITAL_RULES,
            rules.OUTSIDE_SCHOOL_AGE_RULES,
        )
        return self.corrections.apply("final_category", df)

    @cached_property
    def _own_programs(self) -> DataFrame:
        """A district's own programs, except those to which the state chart gives a category in a year of use."""
        used_programs = union_by_name(
            *(
                df.select(*_PROGRAM_KEY, "fiscal_year").distinct()
                for df in (self.purchases, self.payroll)
            )
        )
        state_programs = with_program_details(used_programs, self.sheets.chart).filter(
            "p_subcode IS NOT NULL"
        )
        local_programs = self.sheets.district_programs.join(
            state_programs, _PROGRAM_KEY, "left_anti"
        )
        return materialize(
            derive_columns(local_programs, own_program="true"), "own-programs"
        )

    @cached_property
    def _roles(self) -> DataFrame:
        """Positions whose salary object codes identify a role, with an ``executive`` flag and an ``assignments`` map.

        Each assignment holds a ``principal`` flag and the ``staff_subcode`` implied by a salary that would
        otherwise remain general instruction. Rows without a payee heavily skew the position key, so this
        aggregates and joins back instead of using a window function. Each position has few assignments.
        """
        staff_objects = list(codes.SALARY_OBJECTS.values())
        role_objects = chain(
            codes.EXECUTIVE_OBJECTS, codes.PRINCIPAL_OBJECTS, *staff_objects
        )
        salaries = self._defaults(
            payroll_to_expenses(self.payroll).filter(is_in("u_object", role_objects))
        )
        salaries = apply_rules(
            self._by_place(self._by_program(salaries)), rules.GENERAL_FUNCTION_RULES
        )

        rank_cases = " ".join(
            f"WHEN {is_in('u_object', object_codes)} THEN {rank}"
            for rank, object_codes in enumerate(staff_objects)
        )
        min_rank_expr = f"min(IF(subcode = '{codes.GENERAL_INSTRUCTION}', CASE {rank_cases} END, NULL))"
        assignments = aggregate(
            salaries,
            ASSIGNMENT_KEY,
            executive=f"bool_or({is_in('u_object', codes.EXECUTIVE_OBJECTS)})",
            principal=f"bool_or({is_in('u_object', codes.PRINCIPAL_OBJECTS)})",
            staff_subcode=f"{string_array(codes.SALARY_OBJECTS)}[{min_rank_expr}]",
        )
        positions = aggregate(
            assignments.filter("executive OR principal OR staff_subcode IS NOT NULL"),
            POSITION_KEY,
            executive="bool_or(executive)",
            assignments=f"map_from_entries(collect_list(struct({_PROGRAM_FUNCTION_STRUCT}, struct(principal, staff_subcode))))",
        )
        return materialize(positions, "roles")


def assign_teacher_pay_subcode(categorised: DataFrame) -> DataFrame:
    """Assign instructional pay its own category, preserving the rule-based category as ``rule_subcode``."""
    return apply_rules(
        derive_columns(categorised, rule_subcode="subcode"), rules.TEACHER_PAY_RULES
    )
