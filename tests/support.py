"""Shared test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perpupil.sources import schemas


def data_dir(name: str) -> str:
    """Return the path of a sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    assert {name for record in records for name in record} <= set(arrow_schema.names)
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a small DataFrame from a DDL schema and rows given as tuples or dicts."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_inputs(input_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write the given tables as Parquet and return the directory. Other required tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in {*schemas.REQUIRED_TABLES, *tables}:
        pq.write_table(
            make_arrow_table(schemas.TABLES[name], tables.get(name, [])),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))),
        key=_order,
    )


def run_queries_concurrently(
    spark: SparkSession, input_dir: str, *queries: Callable
) -> dict[str, DataFrame]:
    """Run queries in a thread pool, since a single query leaves most cores idle, and return results by query name."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = pool.map(
            lambda query: spark.createDataFrame(query(spark, input_dir).toArrow()),
            queries,
        )
        return {query.__name__: result for query, result in zip(queries, results)}


def run_sql(input_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in an input directory."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "**/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match, ignoring order. Floats use a tolerance because summation order can vary."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert actual[0].keys() == expected[0].keys()
    float_columns = {
        name
        for row in (*actual, *expected)
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0], key=lambda name: name in float_columns)

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(rows, key=lambda row: _order(row[name] for name in columns))

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def _order(values: Iterable) -> list:
    return [(value is None, value) for value in values]
