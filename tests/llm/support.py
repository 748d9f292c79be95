"""Helpers for building and checking small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from perpupil.sql_definitions import build_statement
from tests.support import make_df, run_sql

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "key",
    "_key",
    "__key",
    "cell",
    "node",
    "start",
    "id",
    "content",
    "block",
    "_candidate",
    "c0",
    "a.b",
)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns whose names collide with internal ones."""
    docs = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.withColumns({name: lit("extra") for name in INTERNAL_COLUMN_NAMES})


def assert_extra_columns_unchanged(rows: Iterable[dict]) -> None:
    """Assert that the extra columns added by ``make_documents`` were preserved."""
    assert all(row[name] == "extra" for row in rows for name in INTERNAL_COLUMN_NAMES)


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words that are unlikely to overlap with those of other seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def random_text(seed: int, word_count: int) -> str:
    """Generate a single line of ``word_count`` random words."""
    return " ".join(random_words(seed, word_count))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql_definition(input_dir: str, query_name: str) -> list[tuple]:
    """Run a query's plain-SQL definition and return the sorted rows."""
    return sorted(
        tuple(row.values()) for row in run_sql(input_dir, build_statement(query_name))
    )
