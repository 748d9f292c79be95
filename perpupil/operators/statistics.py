"""Exact medians and least-squares fits for groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from perpupil.operators.groups import BLOCK, aggregate, derive_columns, lookup_join

# Values are bucketed on a log scale. The offset keeps the exponent positive even for the smallest double.
BANDS_PER_DOUBLING = 64
EXPONENT_OFFSET = 1_100

# Relative tolerance below which a variable's remaining variation is treated as rounding error.
NUMERICAL_TOLERANCE = 1e-10

_MIDDLE_RANKS = ("(_count + 1) DIV 2", "_count DIV 2 + 1")


def exact_median(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``median`` per group from a histogram of ``value`` and its frequency, ``copies``.

    Values are first counted in narrow buckets to locate the median's bucket. Only that bucket
    is sorted, so no task holds a whole group. ``histogram`` is scanned twice.
    If ``keys`` includes ``BLOCK``, groups are bounded in size and are sorted within their existing partitions.
    """
    if BLOCK in keys:
        window_sum_template = f"sum(copies) OVER (PARTITION BY {', '.join(keys)} {{}})"
        ranked = derive_columns(
            histogram,
            _rank=window_sum_template.format("ORDER BY value"),
            _count=window_sum_template.format(""),
        )
    else:
        ranked = _rank_median_candidates(histogram, keys)
    low, high = (f"min(IF(_rank >= {rank}, value, NULL))" for rank in _MIDDLE_RANKS)
    return aggregate(ranked, keys, median=f"({low} + {high}) / 2")


def _rank_median_candidates(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values in each group's median buckets, with cumulative count ``_rank`` and group total ``_count``."""
    partition_by = ", ".join(keys)
    magnitude = f"floor((log2(abs(value)) + {EXPONENT_OFFSET}) * {BANDS_PER_DOUBLING})"
    bucketed = derive_columns(
        histogram, _band=f"IF(value = 0, 0, bigint(sign(value)) * {magnitude})"
    )
    bucket_counts = derive_columns(
        aggregate(bucketed, [*keys, "_band"], _in_band="sum(copies)"),
        _below=f"sum(_in_band) OVER (PARTITION BY {partition_by} ORDER BY _band) - _in_band",
        _count=f"sum(_in_band) OVER (PARTITION BY {partition_by})",
    )
    lower_rank, upper_rank = _MIDDLE_RANKS
    median_buckets = bucket_counts.filter(
        f"_below < {upper_rank} AND _below + _in_band >= {lower_rank}"
    )
    return derive_columns(
        lookup_join(bucketed, median_buckets, [*keys, "_band"], "inner"),
        _rank=f"_below + sum(copies) OVER (PARTITION BY {partition_by}, _band ORDER BY value)",
    )


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], outcome: str, predictors: Sequence[str]
) -> DataFrame:
    """Fit one linear regression per group in a single pass. Inputs must be non-null.

    Returns ``observations``, ``intercept``, ``b_<predictor>`` and ``r_squared``; the fit is null if there is
    no unique solution. Each group is reduced to its covariance matrix, and Gauss-Jordan elimination
    yields the coefficients (last column) and the residual variance (last element).
    """
    variables = [*predictors, outcome]
    outcome_idx = len(predictors)
    covariances = ", ".join(
        "array("
        + ", ".join(f"covar_pop({min(x, y)}, {max(x, y)})" for y in variables)
        + ")"
        for x in variables
    )
    moments = aggregate(
        df,
        keys,
        observations="count(*)",
        means="array(" + ", ".join(f"avg({name})" for name in variables) + ")",
        covariance=f"array({covariances})",
    )

    def has_variance(index: int | str) -> str:
        return f"covariance[{index}][{index}] > pow({NUMERICAL_TOLERANCE} * means[{index}], 2)"

    elimination_step = (
        "transform(m, (line, i) -> transform(line, (cell, j) -> "
        "IF(i = k, cell / m[k][k], cell - line[k] * m[k][j] / m[k][k])))"
    )
    solved = derive_columns(
        moments,
        solved=f"aggregate(sequence(0, {outcome_idx - 1}), covariance, (m, k) -> "
        f"IF({has_variance('k')} AND m[k][k] > {NUMERICAL_TOLERANCE} * covariance[k][k], {elimination_step}, NULL))",
    )
    explained_mean = " + ".join(
        f"solved[{index}][{outcome_idx}] * means[{index}]"
        for index in range(outcome_idx)
    )
    return solved.selectExpr(
        *keys,
        "observations",
        f"means[{outcome_idx}] - ({explained_mean}) AS intercept",
        *(
            f"solved[{index}][{outcome_idx}] AS b_{name}"
            for index, name in enumerate(predictors)
        ),
        f"IF({has_variance(outcome_idx)}, 1 - solved[{outcome_idx}][{outcome_idx}] / covariance[{outcome_idx}][{outcome_idx}], NULL) AS r_squared",
    )
