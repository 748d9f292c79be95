"""Exact substring deduplication: remove passages that occur earlier in the corpus, using a blockwise suffix array.

The suffix array of a large corpus is many times the size of the text and does not fit on one machine, so it
is never built in full. Suffixes are partitioned into buckets so that equal prefixes are colocated, and tasks
sort one block of buckets at a time with a difference cover. Buckets are counted first: one with a single
non-periodic run cannot contain a repeat, so most text is never shuffled as suffixes at all.

A skewed bucket that exceeds its capacity, such as for a passage found in a third of all documents, is salted
and sorted in parts. The first occurrences in each part go through another pass with wider, more selective
anchors, until no bucket has to be split. Hashes only assign buckets; repeats are confirmed by comparing bytes.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    inline,
    pmod,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from perpupil.llm.columns import bind_once, document_key, join_attributes, text_or_empty
from perpupil.llm.suffix_buckets import (
    REPEAT_SCHEMA,
    RUN_SCHEMA,
    anchor_runs,
    sort_buckets,
)
from perpupil.operators.groups import aggregate, lookup_join, union_by_name
from perpupil.scratch import materialize, materialize_with_cleanup

_PIECE_KEY = ["doc_id", "version", "start"]


def remove_repeats(
    docs_df: DataFrame, length: int = 100, bucket_bytes: int = 2**19
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier in the input.

    Earlier means in a smaller ``doc_id`` or at a lower offset in the same text; matches never span documents.
    Adds ``removed_spans``, the maximal removed ranges as (``start``, ``end``) UTF-8 byte offsets, and ``kept``,
    the remaining bytes. A span boundary can split a character, so apply ``make_valid_utf8`` before using
    ``kept`` as text. Null text is treated as empty. Null IDs sort last, and different texts with the same ID are
    ordered by hash. Rows with the same ID and text count as one document, and each gets the same result.
    Very long texts are searched in full and must fit in one task. Empty input produces empty output.
    """
    if length < 8 or bucket_bytes < 8 * length:
        raise ValueError(
            "Repeats must be at least 8 bytes long, and a bucket must hold 8 of them."
        )
    spark = docs_df.sparkSession
    content = text_or_empty().cast("binary")
    pieces_df = docs_df.select(document_key().alias("key"), content.alias("content"))
    pieces_df = pieces_df.selectExpr("key.*", "0L AS start", "content")
    spans_df = materialize_with_cleanup(
        spark,
        "removed-spans",
        lambda: _merge_spans(_find_repeats(pieces_df, length, bucket_bytes), length),
    )

    def remove_spans(text_bytes: Column) -> Column:
        starts = array_prepend("removed_spans.end", 0)
        ends = array_append("removed_spans.start", F.length(text_bytes))
        retained_segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(retained_segments, "").cast("binary")

    annotated_df = join_attributes(docs_df, document_key(), spans_df).withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    return annotated_df.withColumn("kept", bind_once(content, remove_spans))


def _find_repeats(pieces_df: DataFrame, length: int, bucket_bytes: int) -> DataFrame:
    """Return each document's runs (``start``, ``suffixes``) of suffixes whose ``length``-byte prefix occurs earlier."""
    repeat_dfs = []
    for pass_index in count():
        width = max(8, (length // 3, length * 3 // 4, length)[min(pass_index, 2)])
        compute_runs = partial(anchor_runs, length=length, width=width, seed=pass_index)
        find_candidates = partial(
            _find_candidate_runs,
            pieces_df.mapInArrow(compute_runs, RUN_SCHEMA),
            length,
            bucket_bytes,
        )
        snippets_df = _extract_snippets(
            pieces_df,
            materialize_with_cleanup(
                pieces_df.sparkSession, "shared-runs", find_candidates
            ),
            length,
        )
        bucketed_df = snippets_df.repartition("anchor", "part").sortWithinPartitions(
            "anchor", "part"
        )
        results_df = materialize(
            bucketed_df.mapInArrow(partial(sort_buckets, length=length), REPEAT_SCHEMA),
            "findings",
        )
        repeat_dfs.append(results_df.filter("content IS NULL"))
        pieces_df = results_df.filter("content IS NOT NULL").drop("suffixes")
        if pieces_df.isEmpty():
            return union_by_name(*repeat_dfs)


def _find_candidate_runs(runs: DataFrame, length: int, bucket_bytes: int) -> DataFrame:
    """Collect each piece's runs whose bucket may contain a repeat, with the number of parts to split that bucket into."""
    runs = materialize(runs, "runs")
    bucket_stats_df = aggregate(
        runs,
        ["anchor"],
        visits="sum(1 + int(periodic))",
        size=f"sum(suffixes + {length - 1})",
    )
    shared_anchors_df = bucket_stats_df.filter("visits > 1").selectExpr(
        "anchor", f"ceil(size / {bucket_bytes}) AS parts"
    )
    candidates_df = runs.join(
        materialize(shared_anchors_df, "shared-anchors"), "anchor"
    )
    return aggregate(
        candidates_df,
        _PIECE_KEY,
        runs="collect_set(struct(anchor, offset, suffixes, parts))",
    )


def _extract_snippets(
    pieces_df: DataFrame, candidate_runs_df: DataFrame, length: int
) -> DataFrame:
    def build_snippet(content: Column, run: Column) -> Column:
        start = col("start") + run["offset"]
        return struct(
            run["anchor"].alias("anchor"),
            pmod(
                xxhash64("doc_id", "version", start, run["anchor"]), run["parts"]
            ).alias("part"),
            (run["parts"] > 1).alias("split"),
            start.alias("start"),
            substring(content, run["offset"] + 1, run["suffixes"] + (length - 1)).alias(
                "content"
            ),
        )

    snippets = bind_once(
        col("content"),
        lambda content: transform("runs", lambda run: build_snippet(content, run)),
    )
    return lookup_join(pieces_df, candidate_runs_df, _PIECE_KEY, "inner").select(
        "doc_id", "version", inline(snippets)
    )


def _merge_spans(repeats_df: DataFrame, length: int) -> DataFrame:
    """Merge the runs' overlapping or adjacent byte ranges. Runs share no suffix, so sorting by start also sorts by end."""
    sorted_spans = f"sort_array(collect_set(struct(int(start) AS start, int(start + suffixes + {length - 1}) AS end)))"
    opening_spans = (
        "filter(covered, (span, at) -> at = 0 OR span.start > covered[at - 1].end)"
    )
    closing_spans = "filter(covered, (span, at) -> at = size(covered) - 1 OR covered[at + 1].start > span.end)"
    return aggregate(
        repeats_df, ["doc_id", "version"], covered=sorted_spans
    ).selectExpr(
        "struct(doc_id, version) AS key",
        f"zip_with({opening_spans}, {closing_spans}, (head, tail) -> struct(head.start, tail.end)) AS removed_spans",
    )
