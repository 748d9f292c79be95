"""Spark session configuration and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from perpupil import files

# Performance settings that the jobs apply to any session. They do not affect results.
JOB_SETTINGS = {
    # Let adaptive skew joins split hot keys, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which makes long rule lists many times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Rows compress to a few bytes but are expensive to process, so even one megabyte is worth parallelizing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
    # Bucketed tables have one sorted file per bucket, so sort-merge joins can skip the sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Each step materializes its output, after which its shuffle files only waste disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tables are partitioned by district, with too few partitions to justify a Spark job for file listing.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

SESSION_SETTINGS = {
    # Codegen produces several hundred classes per run, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark rebuilds the full plan string after every stage, and PySpark captures the call site of every expression.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Rows are about 30 times larger in a shuffle than in Parquet.
STORED_BYTES_PER_PARTITION = 8 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 200_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Session config keys that record the partition count this library chose and the tables it was tuned for.
_TUNED_PARTITIONS_KEY = "spark.perpupil.shuffle.sizedTo"
_TUNED_FOR_KEY = "spark.perpupil.shuffle.sizedFor"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master and executor configuration is left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("perpupil")
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def apply_job_settings(spark: SparkSession) -> None:
    """Apply ``JOB_SETTINGS`` without overriding any that the user has set explicitly."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def tune_shuffle_partitions(spark: SparkSession, tables: Sequence[str]) -> None:
    """Set the shuffle partition count from the on-disk size of the largest table, unless the user has set it.

    Spark's default of 200 is far too many for one district and far too few for a large state.
    """
    paths = ",".join(tables)
    set_by_user = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) not in (
        None,
        spark.conf.get(_TUNED_PARTITIONS_KEY, None),
    )
    if set_by_user or spark.conf.get(_TUNED_FOR_KEY, None) == paths:
        return
    max_table_bytes = max(
        (files.size(spark, path) for path in tables if files.exists(spark, path)),
        default=0,
    )
    target_partitions = min(
        max_table_bytes // STORED_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    partitions = str(max(target_partitions, spark.sparkContext.defaultParallelism))
    for key, value in {
        _SHUFFLE_PARTITIONS_KEY: partitions,
        _TUNED_PARTITIONS_KEY: partitions,
        _TUNED_FOR_KEY: paths,
    }.items():
        spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that one can start while another's stragglers finish.

    The tasks inherit the caller's job group and scratch scope. Results are returned in submission order.
    An exception is raised only after all tasks have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]
