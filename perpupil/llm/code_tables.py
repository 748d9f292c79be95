"""Multi-index hash tables over binary codes, shuffled once at build time and probed in place.

Each segment's table is partitioned into *cells* by key prefix. Adjacent cells form a *zone*, and the number of
zones is capped at the number of shuffle partitions (with at least one per segment). A *lane* is a bucketing key:
each zone has one, or is salted across several if it is skewed. A query is replicated once to each lane within its
radius, so its fan-out is at most twice the number of zones, regardless of the number of codes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    from_json,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from perpupil.buckets import get_bucket_count, materialize_buckets


@dataclass(frozen=True)
class KeyLayout:
    """Defines how codes are split into keys, and the prefix lengths that identify a key's cell and zone."""

    segments: int
    key_bits: int
    cell_bits: int
    zone_bits: int

    @classmethod
    def fitting(
        cls, code_bytes: int, num_rows: int, rows_per_cell: int, max_zones: int
    ) -> KeyLayout:
        """Choose a layout with keys of about log2(num_rows) bits, which balances lookup and verification cost."""
        key_widths = [8 * width for width in (1, 2, 3, 4) if code_bytes % width == 0]
        key_bits = min(key_widths, key=lambda bits: abs(bits - math.log2(num_rows + 1)))
        segments = 8 * code_bytes // key_bits
        cell_bits = min((num_rows // rows_per_cell).bit_length(), key_bits)
        return cls(
            segments,
            key_bits,
            cell_bits,
            min((max_zones // segments // 2).bit_length(), cell_bits),
        )

    @property
    def inner_bits(self) -> int:
        """The number of key bits that vary within a cell."""
        return self.key_bits - self.cell_bits

    @property
    def zones(self) -> int:
        """The total number of zones across all segments."""
        return self.segments << self.zone_bits

    def keys(self, codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return a matrix of segment keys with one row per code."""
        raw_bytes = np.frombuffer(
            b"".join(codes.to_numpy(zero_copy_only=False)), np.uint8
        )
        return (
            raw_bytes.reshape(len(codes), self.segments, -1)
            @ 256 ** np.arange(self.key_bits // 8)[::-1]
        )

    def bits_to(
        self, keys: np.ndarray, partition_id: int, prefix_bits: int
    ) -> np.ndarray:
        """Return each code's Hamming distance to a cell or zone identified by a key prefix of ``prefix_bits`` bits."""
        segment, prefix = divmod(partition_id, 2**prefix_bits)
        return np.bitwise_count(
            (keys[:, segment] >> (self.key_bits - prefix_bits)) ^ prefix
        )

    def entries(self, codes: DataFrame) -> DataFrame:
        """Explode each row into one row per segment, adding the ``cell`` and ``zone`` of that segment's key."""
        key_bytes = self.key_bits // 8
        key = f"bigint(conv(hex(substr(code, segment * {key_bytes} + 1, {key_bytes})), 16, 10))"
        cell = f"shiftleft(bigint(segment), {self.cell_bits}) + shiftright({key}, {self.inner_bits})"
        cells = expr(f"transform(sequence(0, {self.segments - 1}), segment -> {cell})")
        zone = shiftright("cell", self.cell_bits - self.zone_bits).cast("int")
        return codes.withColumn("cell", explode(cells)).withColumn("zone", zone)


@dataclass(frozen=True)
class CodeTables:
    """The materialized hash tables.

    Attributes:
        layout: how codes are split into keys.
        lanes: the number of lanes per zone; 0 for an empty zone.
        blocks: one row per block of ``members`` (indexed codes) from a single cell, bucketed by ``lane``.
        block_rows: the maximum number of codes or queries per block.
    """

    layout: KeyLayout
    lanes: list[int]
    blocks: DataFrame
    block_rows: int

    @classmethod
    def build(cls, codes: DataFrame, layout: KeyLayout, block_rows: int) -> CodeTables:
        """Index rows of ``vec_id`` and ``code``. The input is read twice; the first pass detects skewed zones."""
        entries = layout.entries(codes)
        zone_sizes = dict(entries.groupBy("zone").count().collect())
        mean_size = sum(zone_sizes.values()) / layout.zones
        lane_counts = [
            max(round(zone_sizes[zone] / mean_size), 1) if zone in zone_sizes else 0
            for zone in range(layout.zones)
        ]
        salt = pmod(
            xxhash64("code"),
            from_json(lit(str(lane_counts)), "array<long>")[col("zone")],
        )
        salted_df = entries.select(
            (salt * layout.zones + col("zone")).alias("lane"), "cell", "vec_id", "code"
        )
        return cls(
            layout,
            lane_counts,
            materialize_buckets(
                _pack_into_blocks(salted_df, block_rows), "lane", "hash-tables"
            ),
            block_rows,
        )

    def route(self, queries: DataFrame) -> DataFrame:
        """Return blocks of ``visitors`` per ``lane``: the queries whose ``code`` has a key within ``radius`` of its zone."""
        layout = self.layout
        lane_counts = self.lanes
        block_rows = self.block_rows

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = layout.keys(batch["code"])
                radii = batch["radius"].to_numpy()
                for zone, num_lanes in enumerate(lane_counts):
                    in_radius = batch.filter(
                        layout.bits_to(keys, zone, layout.zone_bits) <= radii
                    ).to_struct_array()
                    blocks = pa.ListArray.from_arrays(
                        [*range(0, len(in_radius), block_rows), len(in_radius)],
                        in_radius,
                    )
                    for lane in range(zone, num_lanes * layout.zones, layout.zones):
                        yield pa.record_batch(
                            {"lane": np.full(len(blocks), lane), "visitors": blocks}
                        )

        return queries.mapInArrow(
            route_batches, f"lane long, visitors array<{queries.schema.simpleString()}>"
        )

    def probe(
        self,
        queries: DataFrame,
        compare: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``compare(index_block, query_block)`` so each query is compared once with every block in its radius."""
        layout = self.layout

        def compare_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pair in zip(batch["members"], batch["visitors"]):
                    index_block, query_block = (
                        pa.Table.from_struct_array(block.values) for block in pair
                    )
                    distances = layout.bits_to(
                        layout.keys(query_block["code"]),
                        index_block["cell"][0].as_py(),
                        layout.cell_bits,
                    )
                    if len(
                        in_radius := query_block.filter(
                            distances <= query_block["radius"].to_numpy()
                        )
                    ):
                        yield from compare(index_block, in_radius).to_batches()

        # A sort-merge join buffers its right side (one lane here) and streams the left, so the query side can be any size.
        return (
            self.route(queries)
            .join(self.blocks.hint("merge"), "lane")
            .mapInArrow(compare_blocks, schema)
        )


def _pack_into_blocks(entries: DataFrame, block_rows: int) -> DataFrame:
    """Repartition entries by lane and pack them into blocks. The window and aggregation need no further shuffle."""
    row_index = (
        row_number().over(Window.partitionBy("lane", "cell").orderBy("vec_id")) - 1
    )
    partitioned_df = entries.repartition(get_bucket_count(entries.sparkSession), "lane")
    blocks = partitioned_df.withColumn("block", floor(row_index / block_rows)).groupBy(
        "lane", "cell", "block"
    )
    return blocks.agg(
        collect_list(struct("cell", "vec_id", "code")).alias("members")
    ).select("lane", "members")
