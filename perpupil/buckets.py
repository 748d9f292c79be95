"""Read and write tables that are bucketed and sorted by a key, so that joins on that key avoid a shuffle.

Spark only reads bucketing metadata from a catalog, so each directory is registered as an external table just
long enough to plan the scan or perform the write. Dropping the table does not delete the data files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from perpupil import files
from perpupil.functions.text import literal
from perpupil.scratch import PARQUET_CODEC, new_scratch_path


def get_bucket_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped at ``maxBuckets``, so shuffled and bucketed data are co-partitioned."""
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    return min(int(spark.conf.get(conf_key)) for conf_key in conf_keys)


def materialize_buckets(rows: DataFrame, key: str, label: str) -> DataFrame:
    """Eagerly write ``rows`` to a new scratch table bucketed by ``key``, and return a scan of that table."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    num_buckets = get_bucket_count(spark)
    write_buckets(rows, key, num_buckets, path)
    return scan_buckets(spark, rows.schema, key, num_buckets, path)


def write_buckets(
    rows: DataFrame, key: str, buckets: int, folder: str, order: Sequence[str] = ()
) -> None:
    """Write one Parquet file per bucket to a new directory, sorted by ``order`` (``key`` by default)."""
    writer = (
        rows.repartition(buckets, key)
        .write.bucketBy(buckets, key)
        .sortBy(*(order or [key]))
    )
    writer = writer.option("compression", PARQUET_CODEC)
    with _temporary_table(rows.sparkSession) as table_name:
        writer.saveAsTable(
            table_name,
            format="parquet",
            path=files.qualify_path(rows.sparkSession, folder),
        )


def scan_buckets(
    spark: SparkSession,
    schema: StructType,
    key: str,
    buckets: int,
    folder: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Read the output of ``write_buckets`` from any session. The key, bucket count and sort order must match."""
    with _temporary_table(spark) as table_name:
        spark.sql(f"""
            CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
            CLUSTERED BY ({key}) SORTED BY ({", ".join(order or [key])}) INTO {buckets} BUCKETS
            LOCATION {literal(files.qualify_path(spark, folder))}
        """)
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"perpupil_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
