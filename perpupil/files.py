"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def count(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern such as ``directory/*.json``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return 0 if matches is None else len(matches)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files that match a glob pattern. Intended for a small number of matches."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        match.getPath().getName() for match in file_system.globStatus(hadoop_path) or ()
    ]


def list_data_files(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted paths of the files that Spark would read under a directory."""
    return sorted(
        map(unquote, spark.read.text(directory, recursiveFileLookup=True).inputFiles())
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def scan_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Return one row with ``_metadata`` per file at or under a path, without opening any file."""
    return spark.read.load(
        escape_glob(path), format="binaryFile", recursiveFileLookup=True
    )


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read only the first line of a text file, decompressing it if needed."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(file_system.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    stream = file_system.open(hadoop_path)
    try:
        decompressed = stream if codec is None else codec.createInputStream(stream)
        reader = getattr(spark._jvm, "java.io.InputStreamReader")(decompressed, "UTF-8")
        return getattr(spark._jvm, "java.io.BufferedReader")(reader).readLine() or ""
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, directory: str, name: str, text: str) -> None:
    """Atomically create a small text file."""
    write_bytes(spark, directory, name, text.encode())


def write_bytes(spark: SparkSession, directory: str, name: str, content: bytes) -> None:
    """Atomically create a small file by writing a hidden temporary file and renaming it."""
    file_system, temp_path = resolve_hadoop_path(
        spark, f"{directory}/_{name}.{uuid.uuid4().hex[:12]}.draft"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    _, target_path = resolve_hadoop_path(spark, f"{directory}/{name}")
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"Could not create {directory}/{name}.")
