"""Tests that line deduplication keeps each common line in one document, regardless of batching."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from perpupil.llm import queries
from perpupil.llm.columns import join_attributes, join_sparse_attributes
from perpupil.llm.line_dedup import drop_common_lines, drop_common_lines_incremental
from perpupil.llm.line_runs import LineRuns
from tests.llm.support import (
    assert_extra_columns_unchanged,
    run_sql_definition,
    make_documents,
    get_physical_plan,
    random_text,
)
from tests.support import collect_dicts, collect_tuples

BANNER = "Read on for more made-up news, émile!!!!"


def brute_force(rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, remaining text, line count, dropped line count) for each row."""

    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    cleaned = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        cleaned.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return cleaned


def test_drops_only_lines_meeting_length_and_document_count_thresholds(spark):
    assert len(BANNER) == 40
    short_line, rare_line = BANNER[:-1], "y" * 40
    rows = [
        (1, f"a\n{BANNER}\n\n{short_line}\n{rare_line}\n{rare_line}"),
        (
            2,
            f" \t{BANNER.replace('news', 'NEWS')}\r\n{short_line}\n{rare_line}\n{BANNER}",
        ),
        (3, f"{BANNER}\n{short_line}\n{rare_line}"),
        (4, f"{short_line}\n{rare_line}\n{BANNER.upper()}"),
        (5, BANNER),
        (6, f"{BANNER}\n{short_line}\n{BANNER}"),
    ]
    assert collect_tuples(
        drop_common_lines(make_documents(spark, rows)),
        "doc_id",
        "dropped_lines",
        "text",
    ) == [
        (1, [1], f"a\n\n{short_line}\n{rare_line}\n{rare_line}"),
        (2, [0, 3], f"{short_line}\n{rare_line}"),
        (3, [0], f"{short_line}\n{rare_line}"),
        (4, [], rows[3][1]),
        (5, [0], ""),
        (6, [], rows[5][1]),
    ]


@pytest.mark.parametrize("batches", [1, 6])
def test_edge_case_rows_match_brute_force(spark, batches):
    rng = random.Random(1)
    lines = [random_text(seed, 7) for seed in range(90)]
    rows = [(n, "\n".join(rng.choices(lines, k=5))) for n in range(-20, 70)]
    rows += [
        (None, lines[0]),
        (None, "\n".join(lines)),
        rows[3],
        (4, lines[1]),
        (2**63 - 1, "\n".join(lines[:9])),
    ]
    rows += [
        (100, None),
        (101, ""),
        (102, "\n\n"),
        (-50, "\n".join(rng.choices(lines, k=30_000))),
    ]
    actual = collect_dicts(
        drop_common_lines(make_documents(spark, rows), batches=batches)
    )
    assert_extra_columns_unchanged(actual)
    summary = Counter(
        (row["doc_id"], row["text"], row["n_lines"], len(row["dropped_lines"]))
        for row in actual
    )
    assert summary == Counter(brute_force(rows))


def test_empty_input_returns_empty_output(spark):
    assert drop_common_lines(make_documents(spark, [])).isEmpty()


def test_incremental_batches_are_compacted_and_idempotent(spark, tmp_path):
    def process_batch(batch: int) -> list[bool]:
        runs = LineRuns(spark, str(tmp_path), buckets=3 + batch, runs_per_level=2)
        docs = make_documents(spark, [(2 * batch, BANNER), (2 * batch + 1, BANNER)])
        return [
            bool(text)
            for _, text in collect_tuples(
                drop_common_lines_incremental(docs, runs, batch), "doc_id", "text"
            )
        ]

    assert [process_batch(batch) for batch in (0, 1, 1, 2, 3)] == [[True] * 2] * 3 + [
        [False] * 2
    ] * 2
    runs = LineRuns(spark, str(tmp_path))
    assert [[level for level, _ in runs.runs_after(batch)] for batch in range(4)] == [
        [0],
        [1],
        [1, 0],
        [2],
    ]
    assert collect_tuples(runs.lines_after(3), "documents", "keeper") == [(8, 1)]
    assert "Exchange" not in get_physical_plan(runs.lines_after(3))
    assert spark.catalog.listTables() == []
    with pytest.raises(ValueError, match="Batch 5 has not been added"):
        process_batch(6)


def test_sample_matches_brute_force_and_sql(spark, sample, sample_texts):
    cleaned = brute_force(list(sample_texts.items()))
    expected = [
        (doc_id, *counts, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, *counts in cleaned
    ]
    assert any(dropped for *_, dropped in cleaned)
    assert (
        collect_tuples(queries.line_dedup(spark, sample))
        == sorted(expected)
        == run_sql_definition(sample, "line_dedup")
    )


def test_most_unchanged_documents_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text = when(col("id") % 50 == 0, BANNER).otherwise("own")
    docs = spark.range(1_000, numPartitions=10).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    source_partitions_by_task = defaultdict(list)
    for row in collect_dicts(
        drop_common_lines(docs, batches=1).withColumn("task", spark_partition_id())
    ):
        source_partitions_by_task[row["task"]].append(row["doc_id"] // 100)
    assert sum(map(len, source_partitions_by_task.values())) == 1_000
    assert (
        sum(
            len(partitions)
            for partitions in source_partitions_by_task.values()
            if len(set(partitions)) == 1
        )
        > 800
    )


@pytest.mark.parametrize("max_words", [1, 1_000])
def test_sparse_join_matches_regular_join_despite_bitmap_collisions(spark, max_words):
    df = spark.range(600).selectExpr(
        "nullif(id % 300, 7) AS id", "'own' AS _mask", "'old' AS fact"
    )
    attributes = spark.range(0, 400, 3).selectExpr("id AS key", "string(id) AS fact")
    assert collect_tuples(
        join_sparse_attributes(df, df.id, attributes, max_words)
    ) == collect_tuples(join_attributes(df, df.id, attributes))
