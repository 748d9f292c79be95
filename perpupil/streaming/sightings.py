"""An LSM-style store of all posting occurrences that keeps per-batch reads small as the history grows.

Occurrences for each district and year are stored in *levels* of exponentially increasing capacity. A batch
is merged into the first level that can hold it along with all lower levels, which are cleared atomically in the
same ``Results`` run. A year therefore has a few stored segments rather than one per batch, and an occurrence
is rewritten a few times per level (O'Neil et al., "The Log-Structured Merge-Tree", 1996). Each segment has a
Bloom filter and is read only if it may contain a fingerprint from the batch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame

from perpupil.operators.bloom import build_bloom_filters, probe_bloom_filters
from perpupil.operators.groups import (
    aggregate,
    derive_columns,
    lookup_join,
    collect_with_limit,
    union_by_name,
)
from perpupil.scratch import materialize
from perpupil.sources.inputs import MAX_DISTRICTS, MAX_YEARS
from perpupil.sources.results import Results, Table

FIRST_LEVEL_ROWS = 16_384
LEVEL_GROWTH = 8
# More than enough levels for the largest row count Spark can represent.
LEVELS = range(24)
OCCURRENCE_TABLES = [
    Table(f"posting_sightings_{level}", by_year=True) for level in LEVELS
]
FILTER_TABLES = [Table(f"posting_filters_{level}") for level in LEVELS]

_PARTITION_COLUMNS = ["district_id", "fiscal_year"]


class OccurrenceStore:
    """One micro-batch's view of the store. ``batch_df`` holds its materialized occurrences, each with a ``fingerprint``."""

    def __init__(self, results: Results, batch_df: DataFrame) -> None:
        self._results, self._fresh = results, batch_df
        batch_counts = collect_with_limit(
            aggregate(batch_df, _PARTITION_COLUMNS, rows="count(*)"),
            MAX_DISTRICTS * MAX_YEARS,
            "years of districts",
        )
        self._arrived = {
            (district_id, year): row_count
            for district_id, year, row_count in batch_counts
        }
        existing_tables = results.table_names()
        self._filters = [
            derive_columns(results.read(table, covering=parts), level=str(level))
            for level, table in enumerate(FILTER_TABLES)
            if table.name in existing_tables
            and (parts := results.current_runs(table).keys() & self._arrived.keys())
        ]
        # Occurrence count per non-empty level, for each district and year in the batch.
        self._held: dict[tuple[int, int], dict[int, int]] = defaultdict(dict)
        if self._filters:
            for *part, level, row_count in (
                union_by_name(*self._filters)
                .select(*_PARTITION_COLUMNS, "level", "members")
                .distinct()
                .collect()
            ):
                self._held[tuple(part)][level] = row_count

    def seen_before(self) -> DataFrame:
        """Return the stored occurrences that match a fingerprint in the batch."""
        candidate_parts = defaultdict(list)
        if self._filters:
            bloom_matches = probe_bloom_filters(
                self._fresh,
                union_by_name(*self._filters),
                _PARTITION_COLUMNS,
                "fingerprint",
            )
            for level, *part in (
                bloom_matches.select("level", *_PARTITION_COLUMNS).distinct().collect()
            ):
                candidate_parts[level].append(tuple(part))
        candidates_df = union_by_name(
            self._fresh.limit(0), *self._read(candidate_parts)
        )
        return lookup_join(
            candidates_df,
            self._fresh.select("fingerprint").distinct(),
            ["fingerprint"],
            "left_semi",
        )

    def remember(self) -> None:
        """Merge the batch into the store. A batch replayed after a failure may be stored twice until its levels merge."""
        parts_by_target = defaultdict(list)
        for part, row_count in self._arrived.items():
            parts_by_target[choose_target_level(row_count, self._held[part])].append(
                part
            )
        for target_level, parts in parts_by_target.items():
            parts_to_merge = {
                level: [part for part in parts if level in self._held[part]]
                for level in range(target_level + 1)
            }
            merged_df = union_by_name(
                self._fresh.filter(OCCURRENCE_TABLES[target_level].within(parts)),
                *self._read(parts_to_merge),
            ).distinct()
            merged_df = materialize(merged_df, "sightings")
            bloom_filters = build_bloom_filters(
                merged_df, _PARTITION_COLUMNS, "fingerprint"
            )
            outputs = {
                OCCURRENCE_TABLES[target_level]: merged_df,
                FILTER_TABLES[target_level]: bloom_filters,
            }
            for level in filter(parts_to_merge.get, range(target_level)):
                outputs |= {
                    OCCURRENCE_TABLES[level]: merged_df.limit(0),
                    FILTER_TABLES[level]: bloom_filters.limit(0),
                }
            self._results.publish(outputs, parts)

    def _read(
        self, parts_by_level: Mapping[int, list[tuple[int, int]]]
    ) -> list[DataFrame]:
        return [
            self._results.read(OCCURRENCE_TABLES[level], covering=parts)
            for level, parts in parts_by_level.items()
            if parts
        ]


def choose_target_level(row_count: int, level_sizes: Mapping[int, int]) -> int:
    """Return the first level with capacity for ``row_count`` new rows plus its own and those of all lower levels."""
    for level in count():
        row_count += level_sizes.get(level, 0)
        if row_count <= FIRST_LEVEL_ROWS * LEVEL_GROWTH**level:
            return level
