"""Tests that compaction bounds the number of files read per batch as batches accumulate, without losing rows."""

from __future__ import annotations

import random

from perpupil.operators.bloom import build_bloom_filters, probe_bloom_filters
from perpupil.sources.results import Results, Table
from perpupil.streaming import sightings
from perpupil.streaming.sightings import OccurrenceStore, choose_target_level
from tests.support import make_df, collect_tuples

NOTES_SCHEMA = "district_id BIGINT, school_year INT, text STRING"
OCCURRENCES_SCHEMA = "district_id BIGINT, fiscal_year INT, fingerprint INT, batch INT"


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 40) AS part", "id AS key"
    )
    filters = build_bloom_filters(keys.filter("key < 20000"), ["part"], "key")
    matched_keys = {
        key
        for (key,) in collect_tuples(
            probe_bloom_filters(keys, filters, ["part"], "key"), "key"
        )
    }
    assert matched_keys >= set(range(20_000)) and len(matched_keys) < 20_003


def test_level_count_and_write_amplification_stay_bounded_over_many_batches():
    rows_by_level = {}
    rows_written = 0
    num_batches = 5_000
    batch_size = 3_000
    for _ in range(num_batches):
        target_level = choose_target_level(batch_size, rows_by_level)
        merged_count = batch_size + sum(
            rows_by_level.pop(level, 0) for level in range(target_level + 1)
        )
        rows_by_level[target_level], rows_written = (
            merged_count,
            rows_written + merged_count,
        )
        assert len(rows_by_level) <= 5
    assert (
        sum(rows_by_level.values()) == num_batches * batch_size
        and rows_written < 20 * num_batches * batch_size
    )


def test_files_read_per_batch_stay_bounded_and_occurrences_are_read_only_for_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sightings, "FIRST_LEVEL_ROWS", 20)
    monkeypatch.setattr(sightings, "LEVEL_GROWTH", 3)
    results = Results(spark, str(tmp_path))
    opened_files = []
    original_read = Results.read

    def read_and_track_files(*args, **kwargs):
        opened_files.extend((df := original_read(*args, **kwargs)).inputFiles())
        return df

    monkeypatch.setattr(Results, "read", read_and_track_files)
    for batch in range(11):
        duplicate_keys = [0, 95] if batch == 10 else []
        rows = [
            (1, 2020, key, batch)
            for key in (*range(10 * batch, 10 * batch + 10), *duplicate_keys)
        ]
        opened_files.clear()
        occurrence_store = OccurrenceStore(
            results, make_df(spark, OCCURRENCES_SCHEMA, rows)
        )
        assert collect_tuples(
            occurrence_store.seen_before(), "fingerprint", "batch"
        ) == [(key, key // 10) for key in duplicate_keys]
        assert sum("posting_sightings" in path for path in opened_files) == len(
            duplicate_keys
        )
        occurrence_store.remember()
        assert len(set(opened_files)) <= 5
    assert [
        results.read(table).count() for table in sightings.OCCURRENCE_TABLES[:3]
    ] == [0, 22, 90]
