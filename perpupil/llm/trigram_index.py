"""An inverted index from trigrams to the documents that contain them, built and queried in pure Spark SQL.

Each posting is a bitmap over a block of 64 consecutive ids. Row and group sizes therefore do not grow with
the corpus, even for very common trigrams, and intersecting postings is a bitwise AND.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_or,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    regexp_replace,
    sequence,
    struct,
    substring,
    transform,
    try_element_at,
)

from perpupil.llm.columns import bind_once, join_attributes, text_or_empty
from perpupil.llm.trigram_query import Query
from perpupil.scratch import materialize

# Texts are chunked first, so that exploding does not copy a long text once per trigram.
_CHUNK_SIZE = 512

_BLOCK_EXPR = "shiftright(coalesce(CAST(doc_id AS long), 0), 6)"
_BIT_MASK_EXPR = "shiftleft(1L, CAST(coalesce(doc_id, 0) & 63 AS int))"


def build_index(docs: DataFrame) -> DataFrame:
    """Build postings (``trigram``, ``block``, ``members``) for all texts, normalised as ``trigram_query`` expects.

    Persist the result to reuse it for new patterns. If left lazy, postings are computed only for the trigrams
    that a search needs, since Spark pushes that filter below the aggregation. Rows with the same id share a
    bit, and a null id maps to the bit for id 0; this can only add false positives.
    """
    normalized_text = lower(regexp_replace(text_or_empty(), r"[^\x00-\x7F]", "?")).cast(
        "binary"
    )

    def split_into_chunks(content: Column) -> Column:
        starts = sequence(lit(1), greatest(length(content), lit(1)), lit(_CHUNK_SIZE))
        return transform(
            starts, lambda start: substring(content, start, _CHUNK_SIZE + 2)
        )

    return (
        docs.select(
            expr(f"{_BLOCK_EXPR} AS block"),
            expr(f"{_BIT_MASK_EXPR} AS bit"),
            explode(bind_once(normalized_text, split_into_chunks)),
        )
        .toDF("block", "bit", "stretch")
        .filter("length(stretch) >= 3")
        .selectExpr("*", "explode(sequence(1, length(stretch) - 2)) AS start")
        .groupBy(
            expr("CAST(substring(stretch, start, 3) AS string) AS trigram"), "block"
        )
        .agg(bit_or("bit").alias("members"))
    )


def mark_candidates(
    docs: DataFrame, index: DataFrame, queries: Sequence[Query], output_col: str
) -> DataFrame:
    """Add a boolean array column with one flag per query, set if the document's postings satisfy that query."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = map_from_entries(collect_list(struct("trigram", "members")))
    blocks = (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
    )
    match_bitmaps = blocks.select(
        col("block").alias("key"),
        array(*map(_matching_docs_bitmap, queries)).alias(output_col),
    )
    candidates = materialize(
        match_bitmaps.filter(exists(output_col, lambda bitmap: bitmap != 0)),
        "candidates",
    )
    candidate_flags = transform(
        output_col, lambda bitmap: bitmap.bitwiseAND(expr(_BIT_MASK_EXPR)) != 0
    )
    return join_attributes(docs, expr(_BLOCK_EXPR), candidates).withColumn(
        output_col, coalesce(candidate_flags, array_repeat(lit(False), len(queries)))
    )


def _matching_docs_bitmap(term: Query | str) -> Column:
    if isinstance(term, str):
        return coalesce(try_element_at("postings", lit(term)), lit(0))
    bitmaps = map(_matching_docs_bitmap, term.terms)
    return reduce(
        lambda acc, bitmap: (
            acc.bitwiseAND(bitmap) if term.needs_all else acc.bitwiseOR(bitmap)
        ),
        bitmaps,
    )
