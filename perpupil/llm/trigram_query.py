"""Convert a regular expression into a trigram query that every matching text satisfies.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012), and runs on the syntax
tree from Python's ``re`` module. It is conservative: unsupported constructs add no constraints, so the query
may produce false positives but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Maximum number of exact strings tracked for a run of the pattern before they are flushed to a query.
_MAX_EXACT_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 6

# Patterns run on Java's regex engine, which interprets these differently from Python: class intersections,
# nested classes, vertical whitespace, octal and surrogate escapes, and the comments and Unicode case flags.
_UNSUPPORTED_SYNTAX = re.compile(
    r"&&|\[(?:\\.|[^\]\\])*\[|\\[v0]|\\u[dD]|\(\?[a-z]*[ux]"
)


@dataclass(frozen=True)
class Query:
    """A conjunction or disjunction of trigrams and subqueries."""

    needs_all: bool
    terms: frozenset[Query | str]

    def trigrams(self) -> set[str]:
        """Return all trigrams in this query and its subqueries."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, frozenset())


def trigram_query(pattern: str) -> Query:
    """Build the query for a pattern, assuming lowercased text with non-ASCII characters replaced by ``?``."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _to_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _and_query(terms: Iterable[Query | str]) -> Query:
    terms = frozenset(terms) - {MATCH_ALL}
    first_term = next(iter(terms), None)
    return (
        first_term
        if len(terms) == 1 and isinstance(first_term, Query)
        else Query(True, terms)
    )


def _or_query(alternatives: Iterable[Query]) -> Query:
    alternatives = set(alternatives)
    conjunctions = [query for query in alternatives if query.needs_all]
    alternatives -= {
        stronger
        for stronger in conjunctions
        for weaker in conjunctions
        if weaker.terms < stronger.terms
    }
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        alternatives.pop()
        if len(alternatives) == 1
        else Query(False, frozenset(alternatives))
    )


def _to_query(part: set[str] | Query) -> Query:
    """Convert an analysed subpattern, either a set of exact strings or an existing query, to a query."""
    if isinstance(part, Query):
        return part
    return _or_query(
        _and_query(text[i : i + 3] for i in range(len(text) - 2)) for text in part
    )


def _analyze_sequence(nodes) -> set[str] | Query:
    constraints, exact_strings = [], {""}
    for node in nodes:
        part = _analyze_node(*node)
        if isinstance(part, Query):
            constraints, exact_strings = [
                *constraints,
                _to_query(exact_strings),
                part,
            ], {""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            constraints, exact_strings = [*constraints, _to_query(exact_strings)], part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        _and_query([*constraints, _to_query(exact_strings)])
        if constraints
        else exact_strings
    )


def _analyze_node(opcode, operand) -> set[str] | Query:
    match opcode:
        case syntax.LITERAL:
            return {_fold_code_point(operand)}
        case syntax.RANGE if operand[1] - operand[0] < _MAX_CHAR_CLASS_SIZE:
            return {
                _fold_code_point(code_point)
                for code_point in range(operand[0], operand[1] + 1)
            }
        case syntax.IN:
            members = _analyze_alternation(
                [_analyze_node(*member) for member in operand]
            )
            return (
                members
                if isinstance(members, set) and len(members) <= _MAX_CHAR_CLASS_SIZE
                else MATCH_ALL
            )
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in operand[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(operand[-1])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = operand
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([{""}, _analyze_sequence(body)])
            required_prefix = _analyze_sequence(list(body) * min(min_count, 3))
            return (
                required_prefix
                if min_count == max_count <= 3
                else _to_query(required_prefix)
            )
    return MATCH_ALL


def _analyze_alternation(alternatives: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _or_query(map(_to_query, alternatives))


def _fold_code_point(code_point: int) -> str:
    return chr(code_point).lower() if code_point < 128 else "?"
