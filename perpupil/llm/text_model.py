"""Language identification with a naive Bayes model over hashed byte trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, create_map, lit, pmod, xxhash64

from perpupil.operators.groups import collect_with_limit

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
# Smoothing: the fraction of a language's trigrams assumed to be noise, which caps the penalty for an unseen trigram.
_NOISE_WEIGHT = 0.02
_CHUNK_BYTES = 2**20

# Lowercase ASCII letters, keep non-ASCII bytes unchanged, and map everything else to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios per trigram bucket and language, relative to a random-bytes baseline.

    The last language is ``UNDETERMINED``, the baseline itself. It scores highest for scripts and
    gibberish that match no trained language.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def log_likelihoods(self, spark: SparkSession, text: Column) -> Column:
        """Return one log-likelihood per language for the whole text, or null if it contains no letters."""
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        def score_text(content: bytes | None) -> list[float] | None:
            chunk_scores = [
                np.ones(len(buckets), np.float32)
                @ broadcast_weights.value.take(buckets, axis=0)
                for buckets in _iter_trigram_buckets(content)
            ]
            # Divide by 3 because each byte appears in three overlapping trigrams, which are not independent.
            return (
                (np.sum(chunk_scores, axis=0, dtype=float) / 3).tolist()
                if chunk_scores
                else None
            )

        @arrow_udf("array<double>")
        def log_likelihoods(texts: pa.Array) -> pa.Array:
            return pa.array(map(score_text, texts.to_pylist()), pa.list_(pa.float64()))

        return log_likelihoods(text.cast("binary"))


def train_text_model(
    labelled_df: DataFrame, sample_per_language: int = 2_000
) -> TextModel:
    """Fit the model on about ``sample_per_language`` full texts per ``lang``, sampled by a hash of ``doc_id``.

    Rows with no label or no letters are ignored. If no rows remain, the model has only ``UNDETERMINED``.
    """
    labelled_df = labelled_df.select("doc_id", "text", "lang").filter(
        col("lang") != UNDETERMINED
    )
    row_counts = dict(
        collect_with_limit(
            labelled_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
        )
    )
    row_count_map = create_map(
        *(
            lit(value)
            for pair in {**row_counts, UNDETERMINED: 1}.items()
            for value in pair
        )
    )
    sample_df = labelled_df.filter(
        pmod(xxhash64("doc_id"), row_count_map[col("lang")]) < sample_per_language
    )
    partial_counts_df = sample_df.select(
        "lang", col("text").cast("binary").alias("text")
    ).mapInArrow(_count_trigrams, "lang string, bucket long, count long")
    totals = (
        partial_counts_df.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages, language_indices = np.unique(
        totals["lang"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((_BUCKETS, len(languages) + 1))
    counts[totals["bucket"].to_numpy(), language_indices] = totals["count"].to_numpy()
    counts[:, -1] = 1
    weights = np.log(
        (1 - _NOISE_WEIGHT) * _BUCKETS * counts / counts.sum(axis=0) + _NOISE_WEIGHT
    )
    return TextModel((*languages, UNDETERMINED), weights.astype(np.float32))


def _iter_trigram_buckets(content: bytes | None) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the trigrams centred on each letter, one chunk of text at a time."""
    normalized = np.frombuffer(
        b" %b " % (content or b"").translate(_NORMALIZATION_TABLE), np.uint8
    )
    for start in range(0, len(normalized) - 2, _CHUNK_BYTES):
        chunk = normalized[start : start + _CHUNK_BYTES + 2].astype(np.uint32)
        trigrams = (chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:])[
            chunk[1:-1] != ord(" ")
        ]
        if len(trigrams):
            yield trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, content in zip(
            batch["lang"].to_pylist(), batch["text"].to_pylist()
        ):
            for buckets in _iter_trigram_buckets(content):
                if language not in counts:
                    counts[language] = np.zeros(_BUCKETS, np.int64)
                np.add.at(counts[language], buckets, 1)
    for language, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "count": bucket_counts[nonzero_buckets],
            }
        )
