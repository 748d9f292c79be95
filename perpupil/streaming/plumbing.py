"""Helpers for reading uploads as streams and upserting a stream's changes into a stored table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from perpupil.errors import InputError
from perpupil.operators.groups import lookup_join, union_by_name
from perpupil.scratch import materialize, scratch_scope
from perpupil.sources import schemas
from perpupil.sources.inputs import Inputs, collect_district_years, collect_district_ids
from perpupil.sources.results import Results, Table


def read_upload_stream(
    inputs: Inputs, table_name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read an input table's folder as a file stream, using its declared schema."""
    if not inputs.has(table_name):
        raise InputError(f"table {table_name} is missing")
    reader = inputs.spark.readStream.schema(schemas.TABLES[table_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The braces make the path a glob, which lets the file source accept a single file as well as a folder.
    return inputs.restrict(reader.parquet(inputs.path(f"{{{table_name}}}")))


def start(
    writer: DataStreamWriter, results: Results, name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query that resumes from its checkpoint in the output folder.

    The query polls for uploads every ``trigger_interval`` (such as "10 minutes"). Without an interval, it
    processes all available data and stops.
    """
    trigger: dict[str, Any] = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{results.folder}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    totals: DataFrame,
    results: Results,
    table: Table,
    key_columns: Sequence[str],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start upserting the changed rows of a streaming aggregate into a stored table.

    There is no watermark, since an upload may be years late. The state is one row per key, and the
    keys are accounts rather than transactions.
    """
    update_writer = totals.writeStream.outputMode("update")
    writer = update_writer.foreachBatch(
        lambda batch_df, _: upsert(batch_df, results, table, key_columns)
    )
    return start(writer, results, table.name, trigger_interval)


def upsert(
    updates_df: DataFrame, results: Results, table: Table, key_columns: Sequence[str]
) -> None:
    """Update or insert rows by key. The operation is idempotent.

    Only the affected districts are read and rewritten or, if the table has a ``fiscal_year`` column,
    only the affected district-years.
    """
    with scratch_scope(results.spark):
        df = materialize(updates_df, "changes")
        parts = (
            collect_district_years(df)
            if "fiscal_year" in df.columns
            else collect_district_ids(df)
        )
        current_runs = results.current_runs(table)
        if existing_parts := current_runs.keys() & parts:
            df = union_by_name(
                lookup_join(
                    results.read(table, covering=existing_parts),
                    df,
                    key_columns,
                    "left_anti",
                ),
                df,
            )
        if parts or not current_runs:
            results.publish({table: df}, parts)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others before raising its error."""
    try:
        while active_queries := [query for query in queries if query.isActive]:
            active_queries[0].awaitTermination(1)
            _raise_if_failed(queries)
        _raise_if_failed(queries)
    finally:
        for query in queries:
            query.stop()


def _raise_if_failed(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        if error := query.exception():
            raise error
