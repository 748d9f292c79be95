"""Queries that run each corpus operator on a full table in a data directory, using production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    transform,
)

from perpupil.llm.byte_bpe import ByteBpe, decode_tokens, encode_texts
from perpupil.llm.byte_tokenizer import ByteLevelTokenizer
from perpupil.llm.columns import text_or_empty
from perpupil.llm.corpus import open_table, get_tokenizer_path
from perpupil.llm.fill_in_middle import apply_fill_in_middle, restore_texts
from perpupil.llm.hamming_search import find_nearest_codes, compute_sign_codes
from perpupil.llm.jaccard_join import near_duplicate_groups
from perpupil.llm.language import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from perpupil.llm.line_dedup import drop_common_lines
from perpupil.llm.packing import pack_pieces, compute_stream_count
from perpupil.llm.pieces import WordTokenizer, tokenize_into_pieces
from perpupil.llm.secret_scan import BASE_RULES, REPORT_RULES, find_secrets
from perpupil.llm.sharding import assign_shards
from perpupil.llm.suffix_dedup import remove_repeats
from perpupil.llm.text_model import train_text_model
from perpupil.llm.token_store import compute_document_checksums, write_tokens
from perpupil.llm.vector_search import build_index, find_nearest_vectors
from perpupil.llm.vectors import filter_valid_vectors
from perpupil.scratch import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
STORE_VOCABULARY = "byte_bpe_50k.json"
STORE_SEPARATOR = 0
SEQUENCE_TOKENS = 4096
SHARDS = 8
QUERY_ROW_FILTER = "vec_id % 50 = 0"


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret count per base kind, a digest of those secrets' spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(open_table(spark, sf_dir, "documents"), REPORT_RULES).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of every document and web page. Each row has either a ``doc_id`` or a ``page_id``."""
    docs, pages = (open_table(spark, sf_dir, name) for name in ("documents", "pages"))
    evidence = extract_document_evidence(
        docs, expr("struct(doc_id, CAST(NULL AS long) AS page_id)")
    ).union(
        extract_page_evidence(
            pages, expr("struct(CAST(NULL AS long) AS doc_id, page_id)")
        )
    )
    return (
        identify_languages(evidence, train_text_model(docs))
        .select("key.*", "*")
        .drop("key")
    )


def byte_bpe_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its token ids and decoded text."""
    vocabulary = ByteBpe.from_file(get_tokenizer_path(BYTE_VOCABULARY))
    encoded = encode_texts(open_table(spark, sf_dir, "documents"), vocabulary)
    return decode_tokens(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier 100-byte substrings, and a digest of the remaining text."""
    return remove_repeats(open_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) AS long) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "CAST(size(removed_spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's size and checksum, and its shard and slot in a shuffle balanced by row count."""
    content = text_or_empty().cast("binary")
    manifest = open_table(spark, sf_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(manifest, SHARDS).selectExpr(
        *manifest.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "row_number",
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, each with a checksum of its token ids."""
    tokenizer = WordTokenizer(get_tokenizer_path(WORD_VOCABULARY))
    pieces = tokenize_into_pieces(docs, tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each piece's position in its document and in its training sequence."""
    docs = open_table(spark, sf_dir, "documents")
    return pack_pieces(
        build_training_pieces(docs).drop("ids"),
        SEQUENCE_TOKENS,
        compute_stream_count(docs),
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's line count, the number of common lines dropped, and a digest of the remaining text."""
    return drop_common_lines(open_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def hamming_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact 10 nearest neighbours of every 50th embedding, by Hamming distance between sign bits."""
    codes = compute_sign_codes(
        filter_valid_vectors(open_table(spark, sf_dir, "embeddings"))
    )
    return find_nearest_codes(codes, codes.filter(QUERY_ROW_FILTER), k=10)


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate top 5 cosine neighbours of every 50th embedding, using a calibrated tree search."""
    embeddings = open_table(spark, sf_dir, "embeddings")
    return find_nearest_vectors(
        build_index(embeddings), embeddings.filter(QUERY_ROW_FILTER), k=5
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component of near duplicates."""
    return near_duplicate_groups(open_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def fill_in_middle_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word-boundary split points, FIM format, and digests of the output and restored text."""
    return restore_texts(
        apply_fill_in_middle(open_table(spark, sf_dir, "documents"))
    ).selectExpr(
        "doc_id",
        "n_units AS n",
        "form",
        "prefix_chars",
        "middle_chars",
        "sha2(output, 256) AS output_sha256",
        "sha2(restored, 256) AS restored_sha256",
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each document's position, length and checksum."""
    docs = open_table(spark, sf_dir, "documents")
    tokenizer = ByteLevelTokenizer(get_tokenizer_path(STORE_VOCABULARY))
    return compute_document_checksums(
        write_tokens(
            docs, tokenizer, STORE_SEPARATOR, new_scratch_path(spark, "tokens")
        ).read()
    )
