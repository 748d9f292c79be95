"""Detect duplicate postings, regardless of the time between their uploads.

This requires the full posting history, which is too large for streaming state. Instead, each posting is stored
in a table as a compact occurrence record. A duplicate has the same district and fiscal year as its original, so
each micro-batch is compared only with earlier occurrences from its own districts and years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from perpupil.expenses.swap import TRANSACTION_COLUMNS
from perpupil.operators.groups import (
    aggregate,
    derive_columns,
    lookup_join,
    union_by_name,
)
from perpupil.scratch import materialize, scratch_scope
from perpupil.sources.results import Results, Table
from perpupil.streaming.plumbing import start, upsert
from perpupil.streaming.sightings import OccurrenceStore

DUPLICATE_POSTINGS = Table("repeated_postings")

# JSON distinguishes nulls from empty strings and preserves field boundaries; SHA-256 collisions are negligible.
_FINGERPRINT_EXPR = (
    f"unhex(sha2(to_json(struct({', '.join(TRANSACTION_COLUMNS)}, posting_date)), 256))"
)
_DEDUP_KEY = ["fingerprint"]


def start_duplicate_detection(
    postings: DataFrame, results: Results, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of duplicate postings, each with the ID of its original."""
    occurrences = postings.selectExpr(
        f"{_FINGERPRINT_EXPR} AS fingerprint",
        "district_id",
        "fiscal_year",
        "ledger_id",
        "batch_id",
        "loaded_at",
        "total",
    )
    writer = occurrences.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df, results)
    )
    return start(writer, results, DUPLICATE_POSTINGS.name, trigger_interval)


def process_batch(occurrences: DataFrame, results: Results) -> None:
    """Store a micro-batch's occurrences and upsert the duplicates of all its postings.

    A late-arriving posting with an earlier upload time becomes the new original. Replaying a batch
    after a failure is idempotent.
    """
    with scratch_scope(results.spark):
        batch_df = materialize(occurrences, "sightings")
        occurrence_store = OccurrenceStore(results, batch_df)
        upsert(
            _find_duplicates(union_by_name(batch_df, occurrence_store.seen_before())),
            results,
            DUPLICATE_POSTINGS,
            ["ledger_id"],
        )
        occurrence_store.remember()


def _find_duplicates(occurrences: DataFrame) -> DataFrame:
    fingerprint_groups = aggregate(
        occurrences,
        _DEDUP_KEY,
        original="min(struct(loaded_at, ledger_id, batch_id))",
        repeated="min(ledger_id) != max(ledger_id)",
    )
    matches = lookup_join(
        occurrences, fingerprint_groups.filter("repeated"), _DEDUP_KEY, "inner"
    )
    with_original = derive_columns(
        matches,
        original_id="original.ledger_id",
        same_batch="batch_id = original.batch_id",
    )
    duplicates = with_original.filter("ledger_id != original_id")
    return duplicates.select(
        "ledger_id", "district_id", "fiscal_year", "total", "original_id", "same_batch"
    ).distinct()
