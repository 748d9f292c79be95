"""Forward fill and backfill of nulls within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from perpupil.operators.groups import (
    aggregate,
    derive_columns,
    lookup_join,
    union_by_name,
)
from perpupil.scratch import materialize

# Maximum group size to process as a single window partition.
WINDOW_ROWS = 50_000


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: str,
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Forward-fill nulls within each group, then backfill any leading nulls.

    ``order`` is a non-null sort expression. A group of up to ``window_rows`` rows uses a single window
    partition. Larger groups are range-partitioned into chunks, and each chunk is prepended with a seed
    row that carries the fill values from the rest of its group.
    """
    positioned = derive_columns(df, _position=order, _stretch="0")
    large_groups = materialize(
        aggregate(df, keys, _rows="count(*)").filter(f"_rows > {window_rows}"),
        "large-groups",
    )
    if not large_groups.isEmpty():
        partitioned = lookup_join(
            positioned, large_groups, keys, "left_semi"
        ).repartitionByRange(*keys, "_position")
        # Range boundaries are sampled, so materialize to ensure seeds and data rows use the same chunks.
        chunks = materialize(
            derive_columns(partitioned, _stretch="spark_partition_id()"), "stretches"
        )
        positioned = union_by_name(
            lookup_join(positioned, large_groups, keys, "left_anti"),
            chunks,
            _compute_chunk_seeds(chunks, keys, columns),
        )
    window_spec = (
        f"PARTITION BY {', '.join(keys)}, _stretch ORDER BY _position NULLS FIRST"
    )
    filled = derive_columns(
        positioned,
        **{
            column: _nearest_non_null_expr(column, column, window_spec, "CURRENT ROW")
            for column in columns
        },
    )
    return filled.filter("_position IS NOT NULL").drop("_position", "_stretch")


def _compute_chunk_seeds(
    chunks: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each chunk's seed row from the first and last non-null values of the chunks in its group."""
    position_exprs = {
        column: f"IF({column} IS NULL, NULL, _position)" for column in columns
    }
    boundary_values = aggregate(
        chunks,
        [*keys, "_stretch"],
        **{
            f"_first_{column}": f"min_by({column}, {position_exprs[column]})"
            for column in columns
        },
        **{
            f"_last_{column}": f"max_by({column}, {position_exprs[column]})"
            for column in columns
        },
    )
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY _stretch"
    seed_exprs = {
        column: _nearest_non_null_expr(
            f"_last_{column}", f"_first_{column}", window_spec, "1 PRECEDING"
        )
        for column in columns
    }
    return derive_columns(boundary_values, **seed_exprs).select(
        *keys, "_stretch", *columns
    )


def _nearest_non_null_expr(
    forward_fill_col: str, backfill_col: str, window_spec: str, frame_end: str
) -> str:
    """Return SQL for the last preceding non-null value, falling back to the next one.

    With no preceding value, the next is the window's first non-null, which takes one scan instead of one per row.
    """
    frame = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        f"coalesce(last({forward_fill_col}, true) OVER ({frame} {frame_end}), "
        f"first({backfill_col}, true) OVER ({frame} UNBOUNDED FOLLOWING))"
    )
