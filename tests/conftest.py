"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from perpupil.session import apply_job_settings, build_session
from tests.rough_data import write_fuzzed_copy
from tests.support import data_dir

LOCAL_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "4",
    # Fail the test on any accidental cross join.
    "spark.sql.crossJoin.enabled": "false",
    "spark.driver.memory": "6g",
    # The tests run many plans on few rows, for which the JVM's optimising compiler costs more than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(LOCAL_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    apply_job_settings(session)
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the smallest sample dataset."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def rough(spark, sample, tmp_path_factory) -> str:
    """Return the path to a fuzzed copy of the sample with nulls, duplicates and malformed values."""
    return write_fuzzed_copy(sample, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
