"""Line-level deduplication: remove common lines, such as licences and banners, from all documents but one.

Texts are split on line feeds; a null or empty text counts as one empty line. Lines are compared after
trimming ASCII whitespace and lowercasing A to Z. Rows with the same ``doc_id`` count as one document, as
do all rows with a null id, which sorts below every other id. Each input row produces one output row with:

* ``text``: the remaining lines, or the original text (even if null) when no lines are dropped;
* ``n_lines``: the original line count; ``dropped_lines``: the zero-based indices of the dropped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    isnull,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from perpupil.llm.columns import (
    ASCII_WHITESPACE,
    bind_once,
    document_key,
    fingerprint,
    join_sparse_attributes,
    lower_ascii,
    text_or_empty,
)
from perpupil.llm.line_runs import LineRuns
from perpupil.scratch import materialize, materialize_with_cleanup, new_scratch_path


def drop_common_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5, batches: int = 4
) -> DataFrame:
    """Drop each common line from every document except the one with the largest id that contains it.

    A line is common if it has at least ``min_chars`` characters and occurs in at least ``min_documents``
    documents. The input is added to the runs in ``batches`` id ranges, in descending order, so the first batch
    to contain a line also contains its ``keeper``. The batch count affects the size of each step, not the result.
    A very long text is split and rejoined in a single task. Empty input produces empty output.
    """
    spark = docs.sparkSession

    def find_dropped_lines() -> DataFrame:
        lines = materialize(_extract_long_lines(docs, min_chars), "lines")
        quantiles = lines.approxQuantile(
            "doc_id", [step / batches for step in range(batches)], 0.01
        )
        bounds = {int(quantile) for quantile in quantiles[1:] if abs(quantile) < 2**63}
        batch_id_expr = sum(
            (when(col("doc_id") > bound, 0).otherwise(1) for bound in bounds), lit(0)
        )
        runs = LineRuns(spark, new_scratch_path(spark, "line-runs"))
        for batch_id in range(len(bounds) + 1):
            runs.add(batch_id, lines.filter(batch_id_expr == batch_id))
        return _find_lines_to_drop(lines, runs.lines_after(len(bounds)), min_documents)

    return _remove_lines(
        docs, materialize_with_cleanup(spark, "dropped-lines", find_dropped_lines)
    )


def drop_common_lines_incremental(
    docs: DataFrame,
    runs: LineRuns,
    batch_id: int,
    min_chars: int = 40,
    min_documents: int = 5,
) -> DataFrame:
    """Add a batch of new documents to the runs and deduplicate its lines against all batches so far.

    A line is kept in the first batch that contained it. Earlier batches are not reprocessed when a line
    becomes common later. Rerunning a batch is idempotent.
    """

    def find_dropped_lines() -> DataFrame:
        lines = materialize(_extract_long_lines(docs, min_chars), "lines")
        runs.add(batch_id, lines)
        return _find_lines_to_drop(lines, runs.lines_after(batch_id), min_documents)

    return _remove_lines(
        docs,
        materialize_with_cleanup(
            docs.sparkSession, "dropped-lines", find_dropped_lines
        ),
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _extract_long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    keyed = docs.select(document_key().alias("key"), _split_lines().alias("lines"))
    stripped = btrim("line", lit(ASCII_WHITESPACE))
    return (
        keyed.select("key.*", posexplode_outer("lines").alias("number", "line"))
        .filter(length(stripped) >= min_chars)
        .select(
            "doc_id",
            "version",
            "number",
            fingerprint(lower_ascii(stripped)).alias("line_hash"),
        )
    )


def _find_lines_to_drop(
    lines: DataFrame, line_stats: DataFrame, min_documents: int
) -> DataFrame:
    """Return the lines to drop per document. Common lines are stored unbucketed so a skewed key can be split."""
    common = materialize(
        line_stats.filter(col("documents") >= min_documents).drop("documents"),
        "common-lines",
    )
    to_drop = lines.join(common, "line_hash").filter("NOT doc_id <=> keeper")
    by_document = to_drop.groupBy("doc_id", "version").agg(
        sort_array(collect_set("number")).alias("dropped_lines")
    )
    return by_document.select(struct("doc_id", "version").alias("key"), "dropped_lines")


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    def rebuild_text(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped_lines")
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    return join_sparse_attributes(docs, document_key(), lines_to_drop).withColumns(
        {
            "text": when(isnull("dropped_lines"), col("text")).otherwise(
                bind_once(_split_lines(), rebuild_text)
            ),
            "n_lines": size(_split_lines()).cast("long"),
            "dropped_lines": coalesce("dropped_lines", array()),
        }
    )
