"""Tests that block-partitioned seats give the same results as unpartitioned seats and are not reshuffled for queries or writes."""

from __future__ import annotations

import gzip
import re

import pytest
from pyspark.sql import DataFrame

from perpupil.blocks import BlockPartitioner, materialize_blocks
from perpupil.classes.weights import TIME_COLUMNS, with_seat_weights
from perpupil.operators.groups import BLOCK, aggregate, derive_columns, left_join
from perpupil.plans.students import StudentPlan
from perpupil.sources.delimited import Export, read_export, write_export
from perpupil.sources.inputs import Inputs
from perpupil.sources.results import Results, Table
from tests import tiny_state
from tests.support import (
    assert_same_rows,
    make_df,
    collect_dicts,
    collect_tuples,
    write_inputs,
)

NUM_ROWS = 6_000


@pytest.fixture(scope="module")
def seats(spark) -> DataFrame:
    """Skewed seats: one district has 90% of the rows, and a third of the rows have a null school and student."""
    return derive_columns(
        spark.range(NUM_ROWS).toDF("row_id"),
        district_id="IF(row_id % 10 = 0, 2L, 1L)",
        lea_code="IF(row_id % 10 = 0, 'BBBB', 'AAAA')",
        school_year="2020",
        school_number="IF(row_id % 3 = 0, NULL, string(row_id % 40))",
        student_id="IF(row_id % 3 = 0, NULL, row_id DIV 9)",
        class_id="row_id % 500",
        **dict.fromkeys(TIME_COLUMNS, "double(row_id % 7)"),
    )


@pytest.fixture(scope="module")
def stored(seats) -> DataFrame:
    return materialize_blocks(
        BlockPartitioner(seats, block_rows=100).assign(seats), "seats"
    )


def test_skewed_districts_and_schools_do_not_create_oversized_blocks(stored):
    blocks = collect_dicts(
        aggregate(
            stored, [BLOCK], seats="count(*)", districts="count(DISTINCT district_id)"
        )
    )
    assert sum(block["seats"] for block in blocks) == NUM_ROWS
    assert all(
        block["seats"] < NUM_ROWS / 10 and block["districts"] == 1 for block in blocks
    )


def test_weights_are_correct_for_groups_spanning_blocks(spark, seats, stored):
    assert_same_rows(
        collect_dicts(with_seat_weights(stored).drop(BLOCK)),
        collect_dicts(with_seat_weights(seats)),
    )
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


def test_left_join_does_not_match_null_keys_and_keeps_duplicates(spark, seats, stored):
    notes = make_df(
        spark,
        "student_id BIGINT, note STRING",
        [(None, "a"), (1, "b"), (1, "b"), (-1, "c")],
    )
    partitioned_rows, unpartitioned_rows = (
        collect_tuples(left_join(df, notes, ["student_id"]), "row_id", "note")
        for df in (stored, seats)
    )
    assert (
        partitioned_rows == unpartitioned_rows
        and len(unpartitioned_rows) == NUM_ROWS + 6
    )


def test_published_tables_have_no_block_column(spark, seats, stored):
    results = Results.temporary(spark)
    table = Table("seats", by_district=True)
    results.publish({table: stored}, [1, 2])
    assert collect_tuples(results.read(table)) == collect_tuples(seats)


@pytest.mark.parametrize("partitions", ["4", "7"])
def test_large_export_is_compressed_with_one_header_per_file(
    spark, seats, tmp_path, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    df = materialize_blocks(
        BlockPartitioner(seats, block_rows=100).assign(seats), "seats"
    )
    export = Export(df, ["row_id", "student_id"], census=df)
    write_export(export, str(tmp_path / "export"), plain_cells=NUM_ROWS)

    files = [
        gzip.decompress(path.read_bytes()).decode().splitlines()
        for path in tmp_path.glob("export/*/*.txt.gz")
    ]
    assert 2 < len(files) <= 2 * int(partitions)
    assert {lines[0] for lines in files} == {"row_id|student_id"}
    assert sum(len(lines) - 1 for lines in files) == NUM_ROWS
    assert collect_tuples(
        read_export(spark, export.schema, str(tmp_path / "export"))
    ) == collect_tuples(seats, *export.fields)


def test_materialized_seats_are_not_reshuffled_with_auto_broadcast_disabled(
    spark, tmp_path, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = StudentPlan(Inputs(spark, write_inputs(tmp_path, **tiny_state.tables())))
    classes = plan.classes
    for df in (
        classes.class_rows,
        classes.dashboard,
        plan.spending,
        plan.student_spending,
        plan.parent_categories,
    ):
        df.explain("formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
        assert not [
            columns
            for columns in exchange_inputs
            if re.search(r"\b(row_id|weight)#", columns)
        ]
