"""String expressions and helpers for safely embedding Python values in SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

# '$' is escaped because Spark substitutes ${...} variables before it parses an expression.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | int | None) -> str:
    """Format a value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    return f"'{value.translate(_ESCAPES)}'"


def sql_literals(values: Iterable[str | int | None]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def string_array(values: Iterable[str]) -> str:
    """Build an array literal that is typed as ``ARRAY<STRING>`` even when empty."""
    return f"CAST(array({sql_literals(values)}) AS ARRAY<STRING>)"


def is_in(value: str, options: Iterable[str | int]) -> str:
    """Check whether ``value`` is in ``options``; false if ``options`` is empty."""
    in_list = sql_literals(options)
    return f"{value} IN ({in_list})" if in_list else "false"


def recode(value: str, labels: Mapping[str | int | None, str]) -> str:
    """Map ``value`` to its label, or to null if it has none. A ``None`` key matches null values."""
    cases = " ".join(
        f"WHEN {value} <=> {literal(key)} THEN {literal(label)}"
        for key, label in labels.items()
    )
    return f"CASE {cases} END"


def title_case(text: str) -> str:
    """Convert text to title case, treating spaces and hyphens as word separators."""
    words = f"split(lower({text}), '(?<=[ -])')"
    return f"array_join(transform({words}, word -> upper(left(word, 1)) || substr(word, 2)), '')"
