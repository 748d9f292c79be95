"""Plain-SQL definitions of the queries, in DuckDB's dialect, for cross-checking the Spark jobs.

Each is stored in the ``sql`` folder next to its query. They are written for clarity rather than scale, and may
reference another definition by name as if it were a table.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def definitions() -> dict[str, str]:
    """Load the SQL text of every definition, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_statement(name: str) -> str:
    """Build the named definition into a single statement over the input tables."""
    return with_definitions(definitions()[name])


def with_definitions(sql: str) -> str:
    """Prepend the statement's direct and transitive dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = _find_dependencies(sql)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _find_dependencies(definitions()[name])
            pending += dependencies[name]
    ctes = [
        f"{name} AS MATERIALIZED (\n{definitions()[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql


def _find_dependencies(sql: str) -> list[str]:
    return sorted(set(_TABLE_REFERENCE_PATTERN.findall(sql)) & definitions().keys())
