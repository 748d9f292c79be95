"""Read corpus tables and configure the Spark session for long texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from perpupil.session import tune_shuffle_partitions
from perpupil.shipping import ship_library

LARGE_TABLES = ("documents", "pages", "embeddings")

# Performance tuning for the corpus jobs. These settings do not affect results.
CORPUS_SETTINGS = {
    # Text lengths vary by orders of magnitude, so limit the Arrow batches sent to Python workers by bytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Each step materializes its output, after which its shuffle files only waste disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split hot keys with adaptive skew joins, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def prepare(spark: SparkSession) -> None:
    """Ship the library to the executors and apply any corpus settings that the user has not already set."""
    ship_library(spark)
    for key, value in CORPUS_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def open_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Prepare the session, tune shuffle partitions unless the user set them, and read ``corpus_dir/name.parquet``."""
    prepare(spark)
    tune_shuffle_partitions(
        spark, [f"{corpus_dir}/{table}.parquet" for table in LARGE_TABLES]
    )
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(tokenizer_dir, name)
