"""Skew-tolerant aggregation and join helpers.

A window function sends each group to a single task, and the data has hot keys too large for that:
large districts, rows with no student, postings with no payee. Group-level values are therefore computed
with aggregations, which benefit from map-side partial aggregation, and joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

# Block ID column of pre-partitioned rows that should not be reshuffled; see :mod:`perpupil.blocks`.
BLOCK = "_block"

# Exceeds the number of valid name combinations in any rules or corrections table.
_MAX_DISTINCT_NAMES = 10_000


def derive_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the input columns."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def apply_overrides(
    rows: DataFrame, overrides_col: str, columns: Iterable[str]
) -> DataFrame:
    """Override ``columns`` with their entries in the string map ``overrides_col``, including explicit nulls."""
    dtypes = dict(rows.dtypes)
    cast_exprs = {
        name: f"CAST({overrides_col}['{name}'] AS {dtypes[name]})" for name in columns
    }
    override_exprs = {
        name: f"IF(map_contains_key({overrides_col}, '{name}'), {value}, {name})"
        for name, value in cast_exprs.items()
    }
    return derive_columns(rows, **override_exprs)


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute ``measures``, given as SQL aggregates. Null keys are grouped too."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``rows`` on ``keys`` using null-safe equality.

    Spark broadcasts the lookup table if it is small enough. Otherwise the null-safe condition forces
    a separate shuffle on each side, even if the table was just grouped by these keys. This lets
    adaptive query execution (AQE) split skewed partitions; with plain equality the join would
    reuse the aggregation's shuffle and could not be split.

    A left join avoids shuffling block-partitioned rows by distributing the lookup with ``replicate_to_blocks``.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    conditions = [f"{key} <=> {alias}" for key, alias in aliases.items()]
    if how == "left" and BLOCK in rows.columns:
        block_lookup = (
            lookup
            if BLOCK in lookup.columns
            else replicate_to_blocks(lookup, rows, keys)
        )
        lookup = block_lookup.repartition(_get_shuffle_partitions(rows), BLOCK).hint(
            "shuffle_hash"
        )
        aliases[BLOCK] = f"_table{BLOCK}"
        conditions.append(f"{BLOCK} = {aliases[BLOCK]}")
    return rows.join(
        lookup.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def left_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join with standard equality (null keys never match), without shuffling block-partitioned rows."""
    if BLOCK in rows.columns:
        return lookup_join(rows, lookup.dropna(subset=list(keys)), keys)
    return rows.join(lookup, list(keys), "left")


def replicate_to_blocks(
    lookup: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each ``lookup`` row to every ``BLOCK`` of ``rows`` that contains its join key."""
    return lookup_join(rows.select(BLOCK, *keys).distinct(), lookup, keys, "inner")


def attach(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Join group-level aggregates back to each row. ``rows`` is scanned twice."""
    return lookup_join(rows, aggregate(rows, keys, **measures), keys)


def flag_membership(
    rows: DataFrame, members: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's keys exist in ``members``."""
    member_keys = members.selectExpr(*keys, f"true AS {flag_col}").distinct()
    return derive_columns(
        lookup_join(rows, member_keys, keys), **{flag_col: f"{flag_col} IS NOT NULL"}
    )


def compute_modes(
    rows: DataFrame, keys: Sequence[str], order: str, /, **columns: str
) -> DataFrame:
    """Return the mode of each column per group. ``columns`` maps output names to source columns.

    Null counts as a value, and ties are broken by first occurrence in ``order``. All columns are
    counted in a single shuffle.
    """
    source_cols = list(columns.values())
    counts = rows.groupingSets(
        [[*keys, source] for source in source_cols], *keys, *source_cols
    ).agg(
        expr(f"struct(-count(*), min({order})) AS _standing"),
        *(
            expr(f"grouping({source}) = 0 AS _counts_{source}")
            for source in source_cols
        ),
    )
    mode_exprs = {
        name: f"min_by({source}, IF(_counts_{source}, _standing, NULL))"
        for name, source in columns.items()
    }
    return aggregate(counts, keys, **mode_exprs)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition round-robin across all shuffle partitions ahead of a fan-out such as ``explode``.

    AQE sizes tasks by input size, so it would otherwise coalesce these rows into too few partitions.
    """
    return rows.repartition(_get_shuffle_partitions(rows))


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def collect_with_limit(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect job configuration rows to the driver, raising ``ValueError`` if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} {description}.")
    return collected


def collect_distinct_names(names: DataFrame) -> list[Row]:
    """Collect distinct rows of column names or similar identifiers, all of which the caller must validate.

    The valid set is small regardless of table size, so a truncated result always contains an invalid entry.
    """
    return names.distinct().take(_MAX_DISTINCT_NAMES)
