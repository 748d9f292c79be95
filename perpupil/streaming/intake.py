"""Ingest ledger uploads and quarantine postings that lack a valid account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from perpupil.functions.accounts import LOCATION_WIDTH, PROGRAM_WIDTH, is_digits
from perpupil.functions.money import money_sum_or_zero
from perpupil.operators.groups import aggregate, derive_columns, union_by_name
from perpupil.sources import schemas
from perpupil.sources.results import Results
from perpupil.streaming.plumbing import start

ACCEPTED_TABLE = "accepted_postings"
REJECTED_TABLE = "rejected_postings"

HAS_USABLE_ACCOUNT = f"""(
    u_fund IS NOT NULL AND u_function IS NOT NULL AND u_object IS NOT NULL
    AND {is_digits("u_location", f"{{{LOCATION_WIDTH}}}")} AND {is_digits("u_program", f"{{{PROGRAM_WIDTH}}}")}
) IS TRUE"""


def start_ingestion(
    postings: DataFrame, results: Results, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Append valid postings to the accepted table, partitioned by district, and the rest to the rejected table.

    Spark's file sink keeps a commit log, so a restart neither loses nor duplicates rows.
    """
    accepted_writer = postings.filter(HAS_USABLE_ACCOUNT).writeStream.partitionBy(
        "district_id"
    )
    rejected_writer = postings.filter(f"NOT ({HAS_USABLE_ACCOUNT})").writeStream
    return [
        start(
            writer.format("parquet").option("path", f"{results.folder}/{name}"),
            results,
            name,
            trigger_interval,
        )
        for name, writer in {
            ACCEPTED_TABLE: accepted_writer,
            REJECTED_TABLE: rejected_writer,
        }.items()
    ]


def read_postings(results: Results, table_name: str) -> DataFrame:
    """Read the committed rows of ``ACCEPTED_TABLE`` or ``REJECTED_TABLE``."""
    return results.spark.read.schema(schemas.LEDGER).parquet(
        f"{results.folder}/{table_name}"
    )


def upload_summary(results: Results) -> DataFrame:
    """Return the row count and total amount of accepted and rejected postings for each upload."""
    postings = union_by_name(
        derive_columns(read_postings(results, ACCEPTED_TABLE), accepted="true"),
        derive_columns(read_postings(results, REJECTED_TABLE), accepted="false"),
    )
    return aggregate(
        postings,
        ["district_id", "batch_id"],
        accepted_rows="count_if(accepted)",
        accepted_total=money_sum_or_zero("total", "accepted"),
        rejected_rows="count_if(NOT accepted)",
        rejected_total=money_sum_or_zero("total", "NOT accepted"),
    )
