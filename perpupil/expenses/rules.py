"""Statewide rules that reassign expenses to more specific categories.

Each rule pairs a row-level SQL condition with the category to assign. Within a list, the first matching
rule wins; a condition that evaluates to null does not match. ``cascade`` defines the order in which the
lists are applied, and ``codebook`` defines the codes they reference.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from perpupil.expenses import codebook as codes
from perpupil.functions.accounts import IS_COMPENSATION, IS_PURCHASE, starts_with
from perpupil.functions.text import literal, is_in
from perpupil.operators.groups import derive_columns


class Rule(NamedTuple):
    """A SQL condition and the category assigned to matching expenses."""

    condition: str
    subcode: str | None


def apply_rules(expenses: DataFrame, *rule_lists: Sequence[Rule]) -> DataFrame:
    """Apply rule lists to ``subcode`` in order, each operating on the output of the previous list."""
    for rules in rule_lists:
        when_clauses = " ".join(
            f"WHEN {rule.condition} THEN {literal(rule.subcode)}" for rule in rules
        )
        expenses = derive_columns(
            expenses, subcode=f"CASE {when_clauses} ELSE subcode END"
        )
    return expenses


def _when(*conditions: str, to: str | None) -> Rule:
    return Rule(" AND ".join(f"({condition})" for condition in conditions), to)


def _subcode_in(*subcodes: str) -> str:
    return is_in("subcode", subcodes)


def _subcode_is_not(subcode: str) -> str:
    return f"subcode != '{subcode}'"


def _not_in_families(*prefixes: str) -> str:
    """Build a condition excluding category families by subcode prefix (T: transport, U: special needs, E: extracurricular)."""
    return f"NOT {starts_with('subcode', *prefixes)}"


def _function_starts_with(*prefixes: int) -> str:
    return starts_with("u_function", *prefixes)


def _object_in(*objects: int) -> str:
    return is_in("u_object", objects)


def _site_contains(substring: str) -> str:
    return f"contains(site_name, '{substring}')"


_IS_GENERAL_INSTRUCTION = _subcode_in(codes.GENERAL_INSTRUCTION)
_IS_ADMINISTRATION = _subcode_in(codes.ADMIN_PAY, codes.ADMIN_PURCHASES)
_IS_SPECIAL_ED = _subcode_in(*codes.SPECIAL_ED_CATEGORIES)
_IS_NOT_CAREER = "NOT contains(subcode, 'C')"

PROGRAM_RANGE_RULES = [
    _when(f"program_no BETWEEN {first} AND {last}", to=subcode)
    for subcode, (first, last) in codes.PROGRAM_RANGES.items()
]

CAREER_PROGRAM_RULES = [
    _when(starts_with("u_program", prefix), _IS_NOT_CAREER, year_condition, to=subcode)
    for year_condition, programs in [
        (
            f"fiscal_year >= {codes.CAREER_RENUMBERING_YEAR}",
            codes.RENUMBERED_CAREER_PROGRAMS,
        ),
        ("true", codes.CAREER_PROGRAMS),
    ]
    for prefix, subcode in programs.items()
]

# The executive category covers only executives' own compensation; the rest of their budget is administration.
ROLE_RULES = [
    _when("principal", to=codes.SCHOOL_OFFICE),
    _when("executive", to=codes.EXECUTIVES),
    _when(_subcode_in(codes.EXECUTIVES), to=codes.ADMIN_PAY),
]

SITE_RULES = [
    _when(
        _site_contains("Transportation"), _IS_SPECIAL_ED, to=codes.SPECIAL_ED_TRANSPORT
    ),
    _when(
        _site_contains("Transportation"),
        _subcode_is_not(codes.MINOR_CAPITAL),
        to=codes.TRANSPORT,
    ),
    _when(_site_contains("Special Ed"), _not_in_families("U"), to=codes.SPECIAL_ED),
    _when(
        _site_contains("Maintenance"),
        _subcode_is_not(codes.MINOR_CAPITAL),
        to=codes.MAINTENANCE,
    ),
    _when("contains(site_level, 'Preschool')", to=codes.OUTSIDE_SCHOOL_AGE),
]

SERVICE_FUNCTION_RULES = [
    _when(
        _IS_SPECIAL_ED,
        _function_starts_with(codes.TRANSPORT_FUNCTION),
        to=codes.SPECIAL_ED_TRANSPORT,
    ),
    _when(
        _function_starts_with(codes.TRANSPORT_FUNCTION),
        _not_in_families("T", "U"),
        to=codes.TRANSPORT,
    ),
    _when(
        _function_starts_with(codes.FOOD_FUNCTION),
        _subcode_is_not(codes.OTHER_FOOD),
        to=codes.MEALS,
    ),
]

FUND_RULES = [
    _when(
        f"u_fund = {codes.ACTIVITIES_FUND}", _not_in_families("E"), to=codes.ACTIVITIES
    )
]

GENERAL_FUNCTION_RULES = [
    _when(_IS_GENERAL_INSTRUCTION, _function_starts_with(*prefixes), to=subcode)
    for subcode, prefixes in codes.GENERAL_FUNCTIONS.items()
]

GENERAL_OBJECT_RULES = [
    *(
        _when(_IS_GENERAL_INSTRUCTION, _object_in(*objects), to=subcode)
        for subcode, objects in codes.PURCHASE_OBJECTS.items()
    ),
    _when(
        _IS_GENERAL_INSTRUCTION,
        starts_with("u_object", codes.PROPERTY_SERVICES_OBJECT),
        to=codes.MAINTENANCE,
    ),
    *(
        _when(
            _subcode_in(band_subcode),
            _object_in(*codes.SUPPLY_OBJECTS),
            to=supplies_subcode,
        )
        for band_subcode, supplies_subcode in codes.GRADE_BAND_SUPPLIES.items()
    ),
]

SUPPORT_AND_ADMIN_RULES = [
    _when(
        _subcode_in(codes.STUDENT_SUPPORT),
        _function_starts_with(*codes.TEACHING_FUNCTIONS),
        to=codes.GENERAL_INSTRUCTION,
    ),
    _when(_subcode_in(codes.ADMIN_PAY), IS_PURCHASE, to=codes.ADMIN_PURCHASES),
    _when(_subcode_in(codes.ADMIN_PURCHASES), IS_COMPENSATION, to=codes.ADMIN_PAY),
]

ADMIN_FUNCTION_RULES = [
    _when(_IS_ADMINISTRATION, _function_starts_with(*prefixes), to=subcode)
    for subcode, prefixes in codes.ADMIN_FUNCTIONS.items()
]

# Maintenance at an unmapped site gets a null category, since it cannot be attributed to a school or the district.
MAINTENANCE_SITE_RULES = [
    _when(
        _subcode_in(codes.MAINTENANCE),
        "site_level = 'District'",
        _site_contains("District"),
        to=codes.DISTRICT_MAINTENANCE,
    ),
    _when(_subcode_in(codes.MAINTENANCE), "site_row_no IS NULL", to=None),
]

DEBT_AND_CAPITAL_RULES = [
    _when(_object_in(codes.INTEREST_OBJECT), to=codes.DEBT_INTEREST),
    _when(
        "u_object BETWEEN 700 AND 799 OR u_function BETWEEN 4000 AND 4999",
        to=codes.MINOR_CAPITAL,
    ),
]

OUTSIDE_SCHOOL_AGE_RULES = [
    _when(is_in("u_fund", codes.OUTSIDE_SCHOOL_AGE_FUNDS), to=codes.OUTSIDE_SCHOOL_AGE),
    _when(_function_starts_with(codes.COMMUNITY_FUNCTION), to=codes.OUTSIDE_SCHOOL_AGE),
    _when(_subcode_in(*codes.PRESCHOOL_CATEGORIES), to=codes.OUTSIDE_SCHOOL_AGE),
]

TEACHER_PAY_RULES = [_when("incourse = 1", to=codes.TEACHER_PAY)]
