"""Embedding validation, normalisation and ranking helpers shared by both search implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from perpupil.llm.arrays import to_matrix


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for finite, non-zero vectors, deduplicated by id.

    Drops rows with a null id, and vectors that are null, all zero, or contain a null or non-finite
    component. If several vectors share an id, the lexicographically smallest is kept.
    """
    all_finite_expr = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding")
    vectors = vectors.filter(
        f"vec_id IS NOT NULL AND {all_finite_expr} AND exists(embedding, x -> x != 0)"
    )
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def scale_vectors(
    embeddings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their norms, scaled by powers of two to avoid overflow without losing precision."""
    vectors = to_matrix(embeddings).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def normalize_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale the vectors to unit L2 norm."""
    vectors, norms = scale_vectors(embeddings)
    return vectors / norms[:, None]


def get_distinct_lengths(df: DataFrame, length: Column) -> list[int]:
    """Return the sorted distinct lengths. Each is a separate vector space, in practice one per embedding model."""
    return sorted(value for (value,) in df.select(length).distinct().collect())


def top_n_per_group(
    df: DataFrame, group_col: str, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``n`` rows per group with a 1-based ``rank``. Spark pushes the limit below the shuffle."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def limit_duplicates(df: DataFrame, value_col: str, max_duplicates: int) -> DataFrame:
    """Keep the ``max_duplicates`` smallest ids per value. Ties go to the smaller id, so the rest are never returned."""
    return top_n_per_group(df, value_col, max_duplicates, "vec_id").drop("rank")
