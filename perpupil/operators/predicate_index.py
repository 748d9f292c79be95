"""An inverted index that matches rows to per-district predicates using joins instead of one large expression.

A *clause* belongs to a district and is a conjunction of predicates (``tests``). Each predicate has a ``field``,
an ``op`` and ``args``, all strings:

* ``in``: the value exactly equals an arg; ``prefix``: it starts with one; ``contains``: it has one as a substring;
* ``matches``: it contains a match for one of the regular expressions in the args;
* ``between``: it is all digits and lies numerically between the two args, inclusive;
* ``gt``, ``ge`` and ``lt``: numeric comparison with the first arg;
* ``null`` and ``filled``: it is null or non-null. All other predicates fail on null.

Selective predicates are indexed: ``in``, ``prefix`` and ``contains`` by their args, and ``between`` by the one
or two buckets covering its range, using the smallest sufficient power-of-two bucket width. A *band*, the range
formed by a clause's lower and upper bounds on one field, is bucketed the same way.
Each row probes the index with the key types its district uses. A clause matches if all its indexed predicates
are hit and its residual predicates pass (based on Yan and Garcia-Molina, "Index Structures for Selective
Dissemination of Information under the Boolean Model", 1994).

Lookups are deduplicated by *profile*, the values of the columns that a row's district tests. Clauses are never
collected to the driver, and the query plan depends only on which columns are tested.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from perpupil.functions.accounts import parse_program_number
from perpupil.functions.text import string_array
from perpupil.operators.groups import (
    BLOCK,
    aggregate,
    derive_columns,
    left_join,
    lookup_join,
    replicate_to_blocks,
)
from perpupil.scratch import materialize

PROFILE = "_profile"
COMPARISONS = {"gt": ">", "ge": ">=", "lt": "<"}

_OWNER_KEY = ["district_id", PROFILE]
# Defines how a lookup key is derived: the profile slot, the operator, and the key length or bucket exponent.
_PROBE_KEY = ["slot", "op", "width"]
# Longer phrases are indexed by a prefix of this length, which bounds the substring lengths probed per row.
_PHRASE_KEY_CHARS = 32
# Exponent of the smallest power-of-two bucket width; narrower bands also use this width.
_MIN_GRID_EXPONENT = -20


class PredicateIndex:
    """An index over ``clauses``: rows of ``district_id``, ``tests`` and an ``outcome`` of any non-map type.

    ``fields`` must include every tested column. The index is a scratch table and has the same lifetime as one.
    """

    def __init__(self, clauses: DataFrame, fields: Iterable[str]) -> None:
        self.fields = sorted(fields)
        self._postings = materialize(_postings(clauses, self.fields), "predicate-index")
        probes_expr = f"collect_set(struct({', '.join(_PROBE_KEY)}))"
        self._districts = aggregate(self._postings, ["district_id"], probes=probes_expr)

    def attach(
        self, rows: DataFrame, source: DataFrame | None = None, /, **measures: str
    ) -> DataFrame:
        """Add aggregates over the ``outcome`` of each row's matching clauses, or null if none match.

        ``rows`` is scanned twice. If that is expensive, materialize ``with_profile(rows)`` first, or pass a cheaper
        ``source``: an upstream version of the same rows that already has the tested values and any block IDs.
        """
        profiled = rows if PROFILE in rows.columns else self.with_profile(rows)
        probe_rows = profiled if source is None else self.with_profile(source)
        hits = self.candidates(probe_rows).filter(
            f"forall(checks, test -> {_residual_predicate_expr(f'get({PROFILE}, test.slot)')})"
        )
        hit_counts = aggregate(
            hits,
            [*_OWNER_KEY, "clause", "needed", "outcome"],
            found="count(DISTINCT test_no)",
        )
        outcomes = materialize(
            aggregate(hit_counts.filter("found = needed"), _OWNER_KEY, **measures),
            "verdicts",
        )
        outcomes = (
            replicate_to_blocks(outcomes, probe_rows, _OWNER_KEY)
            if BLOCK in rows.columns
            else outcomes
        )
        return (
            left_join(profiled, outcomes, _OWNER_KEY)
            .select(*profiled.columns, *measures)
            .drop(PROFILE)
        )

    def with_profile(self, rows: DataFrame) -> DataFrame:
        """Add the ``PROFILE`` column, after which the tested columns are no longer needed for matching."""
        slots = self._postings.selectExpr(
            "district_id", "explode(array_append(checks.slot, slot)) AS slot"
        )
        tested_slots = aggregate(slots, ["district_id"], _tested="collect_set(slot)")
        value_exprs = (
            f"IF(array_contains(_tested, {slot}), string({name}), NULL)"
            for slot, name in enumerate(self.fields)
        )
        profile_expr = f"CAST(array({', '.join(value_exprs)}) AS ARRAY<STRING>)"
        return derive_columns(
            lookup_join(rows, tested_slots, ["district_id"]), **{PROFILE: profile_expr}
        ).drop("_tested")

    def candidates(self, profiled: DataFrame) -> DataFrame:
        """Return one row per distinct profile and matching index entry.

        Substring matching generates a key per character offset, so key rows carry only a hash of their profile.
        """
        profiles = derive_columns(
            profiled.select(*_OWNER_KEY).distinct(),
            digest=f"unhex(sha2(to_json({PROFILE}), 256))",
        )
        profiles = materialize(profiles, "profiles")
        digest_key = ["district_id", "digest"]
        value = f"get({PROFILE}, slot)"
        keys_expr = f"""CASE op
            WHEN 'in' THEN array({value})
            WHEN 'prefix' THEN array(left({value}, width))
            WHEN 'contains' THEN array_distinct(regexp_extract_all({value}, '(?s)(?=(.{{' || width || '}}))'))
            WHEN 'between' THEN array(string(shiftright({parse_program_number(value)}, width)))
            WHEN 'band' THEN array({_bucket_key_expr(value, "width")})
            ELSE array('')
        END"""
        probes = lookup_join(
            profiles, self._districts, ["district_id"], "inner"
        ).selectExpr("*", "inline(probes)")
        lookup_keys = probes.selectExpr(
            *digest_key, *_PROBE_KEY, f"explode({keys_expr}) AS key"
        )
        return lookup_keys.join(
            self._postings, ["district_id", *_PROBE_KEY, "key"]
        ).join(profiles, digest_key)


def _postings(clauses: DataFrame, fields: list[str]) -> DataFrame:
    """Build one posting per indexed predicate and key. A clause with none gets a district-wide wildcard posting."""
    slot_expr = f"int(array_position({string_array(fields)}, test.field)) - 1"
    predicates_expr = f"transform(coalesce(tests, array()), test -> struct({slot_expr} AS slot, test.op AS op, test.args AS args))"
    split_clauses = derive_columns(
        clauses.selectExpr(
            "district_id",
            "outcome",
            "monotonically_increasing_id() AS clause",
            f"{predicates_expr} AS tests",
        ),
        filed=f"filter(tests, test -> test.op IN ('in', 'prefix', 'contains', 'between')) || {_band_tests_expr()}",
        checks="filter(tests, test -> test.op NOT IN ('in', 'prefix'))",
    )
    range_exponent = "length(bin(bigint(test.args[1]) - bigint(test.args[0])))"
    band_exponent = f"int(greatest(ceil(log2(double(test.args[1]) - double(test.args[0]))) + 1, {_MIN_GRID_EXPONENT}))"
    phrase_prefix = f"left(arg, {_PHRASE_KEY_CHARS})"
    keys_expr = f"""IF(test IS NULL, array(struct(0 AS width, '' AS key)), transform(test.args, arg -> CASE test.op
        WHEN 'in' THEN struct(0 AS width, arg AS key)
        WHEN 'prefix' THEN struct(length(arg) AS width, arg AS key)
        WHEN 'contains' THEN struct(length({phrase_prefix}) AS width, {phrase_prefix} AS key)
        WHEN 'band' THEN struct({band_exponent} AS width, {_bucket_key_expr("arg", band_exponent)} AS key)
        ELSE struct({range_exponent} AS width, string(shiftright(bigint(arg), {range_exponent})) AS key)
    END))"""
    return split_clauses.selectExpr(
        "*", "posexplode_outer(filed) AS (test_no, test)"
    ).selectExpr(
        "district_id",
        "coalesce(test.slot, -1) AS slot",
        "coalesce(test.op, 'any') AS op",
        f"inline(array_distinct({keys_expr}))",
        "clause",
        "coalesce(test_no, 0) AS test_no",
        "greatest(size(filed), 1) AS needed",
        "checks",
        "outcome",
    )


def _band_tests_expr() -> str:
    """Return SQL for a 'band' predicate with the tightest bounds for each slot that ``tests`` limit to a finite range."""

    def bounds_expr(ops: str) -> str:
        bound = f"IF(test.slot = own AND test.op IN ({ops}), try_cast(get(test.args, 0) AS DOUBLE), NULL)"
        return f"transform(tests, test -> {bound})"

    lower_bounds = bounds_expr("'gt', 'ge'")
    upper_bounds = bounds_expr("'lt'")
    band_expr = f"struct(own AS slot, array_max({lower_bounds}) AS low, array_min({upper_bounds}) AS high)"
    finite_bands = f"filter(transform(array_distinct(tests.slot), own -> {band_expr}), band -> abs(band.high - band.low) < 1e300)"
    predicate_expr = "struct(band.slot AS slot, 'band' AS op, array(string(band.low), string(band.high)) AS args)"
    return f"transform({finite_bands}, band -> {predicate_expr})"


def _bucket_key_expr(value: str, exponent: str) -> str:
    """Return SQL for the bucket key of a numeric string, with a bucket width of 2 ** ``exponent``."""
    return f"string(floor(try_cast({value} AS DOUBLE) / pow(2, {exponent})))"


def _residual_predicate_expr(value: str) -> str:
    """Return SQL that evaluates a ``test`` that the index lookup alone cannot decide."""
    numeric_value = f"try_cast({value} AS DOUBLE)"
    bound = "try_cast(get(test.args, 0) AS DOUBLE)"
    return f"""CASE test.op
        WHEN 'null' THEN {value} IS NULL
        WHEN 'filled' THEN {value} IS NOT NULL
        WHEN 'contains' THEN exists(test.args, arg -> contains({value}, arg))
        WHEN 'matches' THEN exists(test.args, arg -> {value} RLIKE arg)
        WHEN 'between' THEN {parse_program_number(value)} >= bigint(test.args[0])
            AND {parse_program_number(value)} <= bigint(test.args[1])
        {" ".join(f"WHEN '{op}' THEN {numeric_value} {sql_op} {bound}" for op, sql_op in COMPARISONS.items())}
    END"""
