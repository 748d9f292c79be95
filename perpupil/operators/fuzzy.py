"""Fuzzy string joins by edit distance, implemented as equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from perpupil.operators.groups import derive_columns, repartition_evenly

# Candidate strings are equal after deleting the characters at _left_at and _right_at (0: no deletion).
# These predicates select the pairs at most one edit apart. Only the first of a run of repeated
# characters counts as deleted, so that each matching pair is emitted exactly once.
_EQUAL = "_left_at = 0 AND _right_at = 0"
_DELETED = "_right_at = 0 AND _left_at > 0 AND (_left_at = 1 OR substr(_rest, _left_at - 1, 1) != _left_char)"
_INSERTED = "_left_at = 0 AND _right_at > 0 AND (_right_at = 1 OR substr(_rest, _right_at - 1, 1) != _right_char)"
_REPLACED = "_left_at > 0 AND _left_at = _right_at AND _left_char != _right_char"
_SWAPPED = (
    "_left_at > 0 AND _right_at = _left_at + 1 AND _left_char = _right_char "
    "AND substr(_rest, _left_at, 1) != _left_char"
)


def join_within_one_edit(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_col: str,
    right_col: str,
) -> DataFrame:
    """Join rows with equal ``keys`` whose strings are at most one edit apart, adding ``edits`` (0 or 1).

    An edit is a single-character insertion, deletion or substitution, or an adjacent transposition. Such
    strings are equal after deleting at most one character from each, so the deletion variants serve as the
    join key. Cost scales with string length rather than with the number of possible pairs.
    """
    # Force a sort-merge join: Spark's size estimate ignores the explode fan-out and could trigger a broadcast.
    candidates = _generate_deletion_variants(left, left_col, "left").join(
        _generate_deletion_variants(right, right_col, "right").hint("merge"),
        ["_rest", *keys],
    )
    matches = candidates.filter(
        " OR ".join(
            f"({predicate})"
            for predicate in (_EQUAL, _DELETED, _INSERTED, _REPLACED, _SWAPPED)
        )
    )
    return derive_columns(matches, edits=f"IF({_EQUAL}, 0, 1)").drop(
        "_rest", "_left_at", "_right_at", "_left_char", "_right_char"
    )


def join_within_edits(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_col: str,
    right_col: str,
    max_edits: int,
) -> DataFrame:
    """Return distinct pairs with equal ``keys`` and Levenshtein distance up to ``max_edits``, added as ``edits``.

    If the left string is split into ``max_edits`` + 1 segments, at least one appears unchanged in the right
    string, at a bounded offset. So the right side only generates the substrings that could match a segment, for
    each possible left length (Li et al., "Pass-Join: A Partition-based Method for Similarity Joins", 2011).
    """
    start, end = (
        f"int(_length * {segment_index} DIV {max_edits + 1})"
        for segment_index in ("_number", "(_number + 1)")
    )
    segment_index_expr = f"explode(sequence(0, {max_edits})) AS _number"
    length_diff = f"(length({right_col}) - _length)"
    segments = left.selectExpr(
        "*", f"length({left_col}) AS _length", segment_index_expr
    )
    segments = derive_columns(
        segments, _segment=f"substr({left_col}, {start} + 1, {end} - {start})"
    )
    substrings = (
        repartition_evenly(right)
        .selectExpr(
            "*",
            f"explode(sequence(length({right_col}) - {max_edits}, length({right_col}) + {max_edits})) AS _length",
        )
        .selectExpr("*", segment_index_expr)
        .selectExpr("*", "explode(sequence(-_number, _number)) AS _shift")
        .filter(
            f"_length >= 0 AND abs({length_diff} - _shift) <= {max_edits} - _number AND {start} + _shift >= 0"
        )
    )
    substrings = derive_columns(
        substrings,
        _segment=f"substr({right_col}, {start} + _shift + 1, {end} - {start})",
    ).drop("_shift")
    segment_key = ["_segment", "_length", "_number"]
    pairs = segments.join(substrings.hint("merge"), [*segment_key, *keys]).drop(
        *segment_key
    )
    return (
        derive_columns(pairs, edits=f"levenshtein({left_col}, {right_col})")
        .filter(f"edits <= {max_edits}")
        .distinct()
    )


def _generate_deletion_variants(df: DataFrame, text_col: str, side: str) -> DataFrame:
    position_col = f"_{side}_at"
    return (
        repartition_evenly(df)
        .selectExpr("*", f"explode(sequence(0, length({text_col}))) AS {position_col}")
        .selectExpr(
            "*",
            f"substr({text_col}, {position_col}, 1) AS _{side}_char",
            f"substr({text_col}, 1, {position_col} - 1) || substr({text_col}, {position_col} + 1) AS _rest",
        )
    )
