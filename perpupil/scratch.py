"""Intermediate tables in the cluster's shared checkpoint directory.

A result that several downstream steps read is written as Parquet rather than cached. It then survives
executor loss, supports column pruning, and gives Spark accurate size statistics for choosing
between a broadcast and a shuffle join.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from perpupil import files

# zstd compresses strings and amounts much better than Spark's default codec, at about the same speed.
PARQUET_CODEC = "zstd"

_application_dirs: dict[str, str] = {}
_application_dirs_lock = threading.Lock()
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to a new scratch table and return a DataFrame that scans it."""
    return write_and_read_back(df, new_scratch_path(df.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate scratch tables it created."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        return write_and_read_back(build_df(), path)


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a path from ``new_scratch_path``, which may belong to an outer scope, and read it back."""
    df.write.parquet(path, compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, deleted when the enclosing scope (or else the Spark application) ends."""
    parent_dir = _scope_dir.get() or get_application_dir(spark)
    return f"{parent_dir}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit, so that jobs and streams do not accumulate them."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope_dir.set(scope_dir)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        file_system, hadoop_path = files.resolve_hadoop_path(spark, scope_dir)
        file_system.delete(hadoop_path, True)


def get_application_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared scratch root. Only that subdirectory is deleted on exit."""
    app_id = spark.conf.get("spark.app.id")
    with _application_dirs_lock:
        if app_id not in _application_dirs:
            app_dir = (
                f"{_get_scratch_root(spark).rstrip('/')}/perpupil-{uuid.uuid4().hex}"
            )
            file_system, hadoop_path = files.resolve_hadoop_path(spark, app_dir)
            file_system.mkdirs(hadoop_path)
            file_system.deleteOnExit(hadoop_path)
            _application_dirs[app_id] = app_dir
        return _application_dirs[app_id]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()
