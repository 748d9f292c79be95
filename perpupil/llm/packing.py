"""Pack document pieces into fixed-length windows using sum-of-squares bin packing.

A histogram counts the partially filled windows by fill level, in tokens. Each piece is assigned to the
level, or to a new window, that minimises the sum of squared counts (Csirik et al., "On the
Sum-of-Squares Algorithm for Bin Packing", 2006). This keeps gaps of every size available, so most
windows are closed by an exact fit and short documents are never split.

The algorithm is online. Pieces are hash-partitioned into streams of bounded length, each with its own
histogram, and each task packs its streams in a single pass.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from perpupil.llm.columns import unique_column_name
from perpupil.llm.pieces import ID_TYPE
from perpupil.session import MAX_SHUFFLE_PARTITIONS

# Padding comes from the windows still open when a stream ends, so longer streams waste less.
DOCUMENTS_PER_STREAM = 16_384


class SumOfSquaresPacker:
    """Online bin packer that tracks the open windows of one stream."""

    def __init__(self, window_size: int):
        self._window, self._opened = window_size, 0
        self._counts = np.zeros(window_size + 1, dtype=np.int32)
        self._windows_at: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a window and return the window id and the piece's offset within it."""
        if not length or not 0 < length <= self._window:
            raise ValueError(
                f"A piece must have 1 to {self._window} tokens, not {length}."
            )
        level = self._best_level(length)
        if level:
            window_id = self._windows_at[level].pop()
            self._counts[level] -= 1
        else:
            window_id, self._opened = self._opened, self._opened + 1
        if level + length < self._window:
            self._windows_at[level + length].append(window_id)
            self._counts[level + length] += 1
        return window_id, level

    def _best_level(self, length: int) -> int:
        """Return the fill level that minimises the sum of squares. Ties go to the fullest; 0 means a new window."""
        counts = self._counts
        max_level = self._window - length
        levels = np.append(np.flatnonzero(counts[: max_level + 1] > 0)[::-1], 0)
        source_delta = (levels > 0) * (1 - 2 * counts[levels])
        target_delta = (levels < max_level) * (1 + 2 * counts[levels + length])
        return int(levels[np.argmin(source_delta + target_delta)])


def compute_stream_count(docs: DataFrame) -> int:
    """Return the number of streams to partition these documents' pieces into."""
    return max(math.ceil(docs.count() / DOCUMENTS_PER_STREAM), 1)


def pack_pieces(pieces: DataFrame, window_size: int, streams: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    The pieces of a sequence are contiguous from offset 0 and total at most ``window_size`` tokens.
    The layout does not depend on partitioning. Duplicate rows and null ids are packed like any others,
    and other columns are passed through. Empty input produces empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    stream_col = unique_column_name(pieces, "stream")
    piece_hash = xxhash64("doc_id", "start", "length")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for stream_id, length in zip(
                batch[stream_col].to_pylist(), batch["length"].to_pylist()
            ):
                if stream_id != current_stream:
                    current_stream = stream_id
                    packer = SumOfSquaresPacker(window_size)
                window_id, offset = packer.place(length)
                sequence_ids.append(window_id * streams + current_stream)
                offsets.append(offset)
            packed = batch.drop_columns(stream_col).append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield packed.append_column("offset", pa.array(offsets, pa.int64()))

    # Partition directly by stream id: hash partitioning would give some tasks several streams and others none.
    partitioned = pieces.withColumn(
        stream_col, pmod(piece_hash, lit(streams)).cast("int")
    )
    partitioned = partitioned.repartitionById(
        min(streams, MAX_SHUFFLE_PARTITIONS), stream_col
    )
    schema = (
        StructType(list(pieces.schema))
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return partitioned.sortWithinPartitions(stream_col, piece_hash).mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(packed: DataFrame, window_size: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: ``ids`` padded to ``window_size``, and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_bytes = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        rpad(token_bytes, window_size * ID_TYPE.itemsize, padding).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
