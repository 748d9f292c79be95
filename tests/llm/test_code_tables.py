"""Tests for query replication, data skew and shuffles in the Hamming search, using synthetic codes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import size

from perpupil.llm.code_tables import CodeTables, KeyLayout
from tests.support import make_df, collect_tuples

BLOCK_ROWS = 50
ZONES = 16


@pytest.fixture(scope="module", params=[6_000, 60_000])
def tables(spark, request) -> CodeTables:
    """Build tables from skewed random codes, a third of which share their first key."""
    code_bytes = np.random.default_rng(5).integers(
        256, size=(request.param, 4), dtype=np.uint8
    )
    code_bytes[::3, :2] = 0
    codes = make_df(
        spark, "vec_id long, code binary", enumerate(map(bytes, code_bytes))
    )
    return CodeTables.build(
        codes, KeyLayout.fitting(4, request.param, BLOCK_ROWS, ZONES), BLOCK_ROWS
    )


def probe(spark, radius: int):
    return make_df(spark, "code binary, radius long", [(b"\xff" * 4, radius)])


def test_query_is_replicated_once_per_lane_within_radius_regardless_of_cell_count(
    spark, tables
):
    assert 2**tables.layout.cell_bits > 2 * ZONES
    assert tables.route(probe(spark, 0)).count() == tables.layout.segments
    assert tables.route(probe(spark, 32)).count() == sum(tables.lanes) <= 2 * ZONES


def test_hot_key_does_not_skew_block_or_lane_sizes(tables):
    lanes, sizes = np.array(
        collect_tuples(tables.blocks.select("lane", size("members").alias("size")))
    ).T
    assert sizes.max() == BLOCK_ROWS
    assert np.bincount(lanes, sizes).max() < 1.5 * sizes.sum() / ZONES


def test_probe_shuffles_only_the_query_side(spark, tables, capsys):
    tables.probe(
        probe(spark, 1), lambda members, _: members.select(["vec_id"]), "vec_id long"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
