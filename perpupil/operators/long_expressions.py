"""Optimizer barriers that keep long chains of row-level rules fast. Neither function changes any values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from perpupil.operators.groups import derive_columns


def split_generated_code(df: DataFrame, column: str) -> DataFrame:
    """Insert a whole-stage codegen boundary at this point in the plan.

    Spark fuses a stage into one method and abandons whole-stage codegen if that method is too large for the
    JVM to optimise, which doubles the stage's cost. Higher-order functions cannot be fused, so an identity
    ``transform`` splits the stage in two. ``column`` must be used downstream.
    """
    return derive_columns(
        df, **{column: f"transform(array({column}), same -> same)[0]"}
    )


def stop_filter_pushdown(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown on a computed column by passing it through a single-element ``explode``.

    Pushdown would inline each rule that derived the column into the next, so the filter expression
    would grow exponentially with the number of rules.
    """
    return derive_columns(df, **{column: f"explode(array({column}))"})
