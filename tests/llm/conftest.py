"""Spark session and sample corpus fixtures for the corpus operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from perpupil.llm.corpus import prepare


@pytest.fixture(scope="session")
def spark(spark) -> SparkSession:
    """Create a session with isolated settings on the shared SparkContext."""
    session = spark.newSession()
    prepare(session)
    return session


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    """Return the sample texts keyed by document id."""
    table = pq.read_table(f"{sample}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
