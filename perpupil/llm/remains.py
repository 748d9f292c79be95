"""Drop the fragments of near-duplicate documents left over after line deduplication.

Near duplicates share most of their lines, so line deduplication leaves one intact and reduces the others to
the lines in which they differ. These fragments are no longer similar, so they are matched by their originals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, split, struct, transform, xxhash64

from perpupil.llm.columns import document_key, join_attributes, text_or_empty
from perpupil.llm.jaccard_join import MIN_PERCENT, SHINGLE_WORDS, near_duplicate_groups
from perpupil.operators.groups import aggregate, attach
from perpupil.scratch import materialize, materialize_with_cleanup


def deduplicate_by_originals(
    docs: DataFrame,
    originals: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Deduplicate documents whose ``originals`` are near duplicates, keeping the one with the fewest bytes removed.

    Ties go to the smallest id. A document's original has the same id and contains all its lines. A document is
    kept if it has no original, if its id is null or maps to different originals, or if its original is null or
    blank. Duplicate rows are kept or dropped together, and all columns pass through unchanged. A very long
    original and its shingles must fit in one Python worker. Empty input produces empty output.

    The result is materialized so that this step's shuffle files and those of a later text shuffle are not on
    disk at the same time.
    """

    def find_duplicates() -> DataFrame:
        components = near_duplicate_groups(
            _add_line_hashes(originals), shingle_size, min_percent
        )
        by_id = aggregate(
            components,
            ["doc_id"],
            family="min(component_id)",
            was="min(outline)",
            other="max(outline)",
        )
        with_originals = _add_line_hashes(docs).join(
            by_id.filter("was = other"), "doc_id"
        )
        ranked = with_originals.filter(
            "size(array_except(outline.lines, was.lines)) = 0"
        ).selectExpr(
            "key",
            "family",
            "struct(was.n_bytes - outline.n_bytes AS lost, key) AS rank",
        )
        return (
            attach(materialize(ranked, "traced"), ["family"], best="min(rank)")
            .filter("rank != best")
            .select("key")
        )

    def drop_duplicates() -> DataFrame:
        return join_attributes(
            docs,
            document_key(),
            materialize_with_cleanup(docs.sparkSession, "remains", find_duplicates),
            "left_anti",
        )

    return materialize_with_cleanup(
        docs.sparkSession, "without-remains", drop_duplicates
    )


def _add_line_hashes(docs: DataFrame) -> DataFrame:
    """Return each text with its ``key`` and ``outline`` (byte size and line hashes), which is shuffled in its place."""
    line_hashes = transform(split(text_or_empty(), "\n"), lambda line: xxhash64(line))
    text_summary = struct(
        octet_length(text_or_empty()).alias("n_bytes"), line_hashes.alias("lines")
    )
    return docs.select(
        "doc_id", "text", document_key().alias("key"), text_summary.alias("outline")
    )
