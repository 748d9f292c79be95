"""Store a corpus in ORC files as a single stream of token ids, ordered by document id.

Each task writes one *shard*, a contiguous range of documents. A row holds at most ``ROW_TOKENS`` ids from one
document, so long documents cannot overflow a reader's batch. ORC run-length encodes all integers into stripes
that are read in parallel. File, stripe and row group statistics, along with Bloom filters on ``doc_id``, let
readers skip data that cannot contain the requested documents or positions.

Row offsets are relative to the shard, so texts can be tokenised and written in one pass. The manifest records
each shard's global offset. It is written last and acts as the commit marker: a folder without it is not a store.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
)

from perpupil import files
from perpupil.llm.arrays import flatten_list_array, concat_ranges, to_list_array
from perpupil.llm.columns import text_or_empty
from perpupil.llm.pieces import ID_TYPE, TextTokenizer
from perpupil.operators.groups import aggregate, derive_columns

ROW_TOKENS = 2048
SHARD_TEXT_BYTES = 64 * 2**20
STRIPE_BYTES = 8 * 2**20
# Rows covered by each row index entry and Bloom filter. This is the minimum that ORC allows.
ROW_GROUP_SIZE = 1000

_ROW_SCHEMA = "shard int, doc_id long, doc_offset long, n_tokens long, offset long, ids array<int>"
_MANIFEST_SCHEMA = "shard int, first_id long, last_id long, documents long, tokens long, shard_start long"


@dataclass(frozen=True)
class TokenStore:
    """Reader for the token store in a folder.

    The read methods return ``doc_id``, ``doc_start`` (the token count of all earlier documents), the document's
    ``n_tokens``, the row's ``start`` offset in the stream, and its token ``ids``.
    """

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return each shard's ``first_id``, ``last_id``, ``documents`` and ``tokens`` counts, and ``shard_start``."""
        if not files.count(
            self.spark, f"{files.escape_glob(self.folder)}/manifest/*.orc"
        ):
            raise FileNotFoundError(f"{self.folder} holds no finished token store.")
        return _scan(self.spark, self.folder, "manifest", _MANIFEST_SCHEMA)

    def read(self) -> DataFrame:
        """Read all rows. Spark splits the files by size, and each task reads the stripes in its split."""
        return self._rows(lit(True))

    def read_documents(self, doc_ids: Collection[int]) -> DataFrame:
        """Read a small set of documents, skipping row groups ruled out by min/max statistics or Bloom filters."""
        return self._rows(col("doc_id").isin(*doc_ids))

    def read_span(self, start: int, end: int) -> DataFrame:
        """Read the rows that overlap stream positions ``[start, end)``, with their ids trimmed to that range."""
        shards = self.manifest().filter(
            f"shard_start < {end} AND shard_start + tokens > {start} AND {start} < {end}"
        )
        first, last = shards.selectExpr(
            "min(struct(shard, shard_start))", "max(struct(shard, shard_start))"
        ).first()
        if first is None:
            return self._rows(lit(False))
        span_predicate = f"""shard BETWEEN {first.shard} AND {last.shard}
            AND (shard > {first.shard} OR offset > {start - first.shard_start - ROW_TOKENS})
            AND (shard < {last.shard} OR offset < {end - last.shard_start})"""
        rows = self._rows(expr(span_predicate)).filter(f"start + size(ids) > {start}")
        start_expr = f"greatest(start, {start})"
        ids_expr = f"slice(ids, int({start_expr} - start) + 1, int(least({end} - {start_expr}, {ROW_TOKENS})))"
        return derive_columns(rows, start=start_expr, ids=ids_expr)

    def _rows(self, condition: Column) -> DataFrame:
        shard_starts = self.manifest().select("shard", "shard_start")
        rows = _scan(self.spark, self.folder, "shards", _ROW_SCHEMA).filter(condition)
        return rows.join(shard_starts, "shard", "left").selectExpr(
            "doc_id",
            "shard_start + doc_offset AS doc_start",
            "n_tokens",
            "shard_start + offset AS start",
            "ids",
        )


def write_tokens(
    docs: DataFrame,
    tokenizer: TextTokenizer,
    end_id: int,
    folder: str,
    shard_bytes: int = SHARD_TEXT_BYTES,
    stripe_bytes: int = STRIPE_BYTES,
) -> TokenStore:
    """Tokenise each full text, append ``end_id``, and write the ids to a new folder in ascending ``doc_id`` order.

    Each shard covers about ``shard_bytes`` of text, or less if needed to use every core. A null or empty text
    yields only ``end_id``. Every input row is treated as a document: null ids sort first, and duplicate ids are
    ordered by text hash. Invalid UTF-8 is replaced, and other columns are not read. Each text, however long, is
    loaded in full by one Python worker. An empty input produces an empty store.
    """
    spark = docs.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    end_id_bytes = np.array([end_id], ID_TYPE).tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            encoded_docs = broadcast_tokenizer.value.encode(batch["text"])
            token_counts = np.array(
                [len(encoded) // ID_TYPE.itemsize + 1 for encoded in encoded_docs],
                np.int64,
            )
            ids = np.frombuffer(end_id_bytes.join([*encoded_docs, b""]), np.int32)
            yield _build_token_rows(
                shard, tokens_written, batch["doc_id"], token_counts, ids
            )
            tokens_written += len(ids)

    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROW_GROUP_SIZE,
        "orc.create.index": True,
        "orc.row.index.stride": ROW_GROUP_SIZE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    _range_partition_docs(docs, shard_bytes).mapInArrow(
        tokenize_partition, _ROW_SCHEMA
    ).write.options(**orc_options).orc(f"{folder}/shards")
    shard_stats = aggregate(
        _scan(spark, folder, "shards", _ROW_SCHEMA).filter("offset = doc_offset"),
        ["shard"],
        first_id="min(doc_id)",
        last_id="max(doc_id)",
        documents="count(*)",
        tokens="sum(n_tokens)",
    )
    derive_columns(
        shard_stats, shard_start="sum(tokens) OVER (ORDER BY shard) - tokens"
    ).write.orc(f"{folder}/manifest")
    return TokenStore(spark, folder)


def compute_document_checksums(rows: DataFrame) -> DataFrame:
    """Compute ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each document from the given store rows.

    The checksum covers the ids encoded as ``ID_TYPE``. Row checksums are computed map-side and then combined
    per document, so token ids are never shuffled.
    """

    @arrow_udf("length long, crc long")
    def checksum_rows(id_lists: pa.Array) -> pa.Array:
        ids, lengths = flatten_list_array(id_lists)
        ids, ends = ids.view(ID_TYPE), np.cumsum(lengths).tolist()
        checksums = [zlib.crc32(ids[start:end]) for start, end in zip([0, *ends], ends)]
        return pa.StructArray.from_arrays(
            [lengths, pa.array(checksums, pa.int64())], ["length", "crc"]
        )

    @arrow_udf("long")
    def combine_row_checksums(row_checksums: pa.Array) -> pa.Array:
        return pa.array(map(_combine_checksums, row_checksums.to_pylist()), pa.int64())

    documents = aggregate(
        rows.select("doc_id", "doc_start", "start", checksum_rows("ids").alias("own")),
        ["doc_start", "doc_id"],
        n_tokens="sum(own.length)",
        pieces="sort_array(collect_list(struct(start, own.length, own.crc)))",
    )
    checksums_df = documents.select(
        "doc_id", "doc_start", "n_tokens", combine_row_checksums("pieces")
    )
    return checksums_df.toDF("doc_id", "start", "n_tokens", "ids_crc32")


def _range_partition_docs(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Range-partition and sort ``doc_id`` and ``text``. Even identical rows may span several partitions."""
    texts = docs.select(col("doc_id").cast("long"), text_or_empty()).toDF(
        "doc_id", "text"
    )
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_shards = num_cores * max(math.ceil(total_bytes / shard_bytes / num_cores), 1)
    keyed_df = derive_columns(
        texts, content="xxhash64(text)", copy="monotonically_increasing_id()"
    )
    sorted_df = keyed_df.repartitionByRange(
        num_shards, "doc_id", "content", "copy"
    ).sortWithinPartitions("doc_id", "content")
    return sorted_df.select("doc_id", make_valid_utf8("text").alias("text"))


def _build_token_rows(
    shard: int,
    base_offset: int,
    doc_ids: pa.Array,
    token_counts: np.ndarray,
    ids: np.ndarray,
) -> pa.RecordBatch:
    """Split each document's ids into rows of at most ``ROW_TOKENS``, with offsets starting at ``base_offset``."""
    row_counts = -(-token_counts // ROW_TOKENS)
    doc_indices = np.repeat(np.arange(len(token_counts)), row_counts)
    offsets_in_doc = ROW_TOKENS * concat_ranges(np.zeros_like(row_counts), row_counts)
    doc_offsets = (base_offset + np.cumsum(token_counts) - token_counts)[doc_indices]
    return pa.record_batch(
        {
            "shard": np.full(len(doc_indices), shard, np.int32),
            "doc_id": doc_ids.take(doc_indices),
            "doc_offset": doc_offsets,
            "n_tokens": token_counts[doc_indices],
            "offset": doc_offsets + offsets_in_doc,
            "ids": to_list_array(
                ids, np.minimum(token_counts[doc_indices] - offsets_in_doc, ROW_TOKENS)
            ),
        }
    )


def _combine_checksums(pieces: list[dict]) -> int:
    """Combine the CRC-32 checksums of consecutive pieces into the checksum of their concatenation.

    CRC-32 is linear, so a prefix changes a piece's checksum just as it changes that of equally many zero bytes.
    """
    crc = pieces[0]["crc"]
    for piece in pieces[1:]:
        zeros = bytes(piece["length"] * ID_TYPE.itemsize)
        crc = zlib.crc32(zeros, crc) ^ zlib.crc32(zeros) ^ piece["crc"]
    return crc


def _scan(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).orc(f"{files.escape_glob(folder)}/{name}")
