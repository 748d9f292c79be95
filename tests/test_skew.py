"""Data skew tests: tasks stay balanced when one hot key holds a third of the rows and auto-broadcast is disabled."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from perpupil.classes.entities import ENTITIES, rejoin_entities, split_entities
from perpupil.classes.weights import with_seat_weights
from perpupil.operators.fill import fill_gaps
from perpupil.operators.groups import aggregate, attach, derive_columns, union_by_name
from perpupil.payroll.matching import (
    select_best_hit_per_name,
    find_name_hits,
    get_name_matched_teachers,
)
from perpupil.sources import schemas
from tests.support import make_df
from tests.tiny_state import make_licence_record

NUM_ROWS = 120_000


@pytest.fixture(autouse=True)
def scaled_down_cluster(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        }
    )


@pytest.fixture
def rows(spark) -> DataFrame:
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id DIV 9) AS key"
    )


def _largest_task_share(df: DataFrame) -> float:
    task_stats_df = aggregate(
        derive_columns(df, task="spark_partition_id()"),
        ["task"],
        size="count(*)",
        digest="max(xxhash64(*))",
    )
    sizes = [task.size for task in task_stats_df.collect()]
    assert sum(sizes) == NUM_ROWS
    return max(sizes) / NUM_ROWS


def test_window_function_baseline_is_skewed(rows):
    assert (
        _largest_task_share(
            derive_columns(rows, total="sum(id) OVER (PARTITION BY key)")
        )
        > 1 / 3
    )


def test_attaching_group_totals_avoids_skew(rows):
    assert _largest_task_share(attach(rows, ["key"], total="sum(id)")) < 0.1


@pytest.mark.parametrize("order", ["id", "xxhash64(id)"])
def test_fill_gaps_avoids_skew_regardless_of_id_distribution(rows, order):
    sparse_df = derive_columns(rows, value="IF(id % 1000 = 0, id, NULL)")
    assert (
        _largest_task_share(
            fill_gaps(sparse_df, ["key"], ["value"], order, window_rows=1_000)
        )
        < 0.1
    )


def test_seat_weights_avoid_skew_on_null_student_ids(rows):
    time_cols = [
        "t_scale",
        "clength_student",
        "clength_class",
        "start_student",
        "end_student",
    ]
    seats_df = derive_columns(
        rows,
        district_id="1L",
        school_year="2020",
        student_id="key",
        class_id="coalesce(key % 500, -1)",
        **dict.fromkeys(
            [*time_cols, "attendance", "total_membership"], "double(id % 7)"
        ),
    )
    assert _largest_task_share(with_seat_weights(seats_df)) < 0.1


def test_rejoin_entities_avoids_skew_on_large_school_with_null_student_ids(rows):
    attribute_exprs = {
        attribute: "1" for entity in ENTITIES.values() for attribute in entity.facts
    }
    seats_df = derive_columns(
        rows,
        row_id="id",
        district_id="1L",
        school_year="2020",
        student_id="key",
        school_number="coalesce(key % 500, -1)",
        core_code="coalesce(key % 700, -1)",
        **attribute_exprs,
    )
    disjoint_key_exprs = dict.fromkeys(
        ["student_id", "school_number", "core_code"], "-2 - key"
    )
    conflicting_df = derive_columns(
        seats_df.filter("key % 100 = 0"),
        **disjoint_key_exprs,
        **dict.fromkeys(attribute_exprs, "int(id % 2)"),
    )
    assert (
        _largest_task_share(
            rejoin_entities(
                seats_df, split_entities(union_by_name(seats_df, conflicting_df))
            )
        )
        < 0.1
    )


def test_duplicate_names_do_not_cause_join_explosion(spark):
    num_people = 2_000
    licences_df = make_df(
        spark,
        schemas.LICENCES,
        [
            make_licence_record(person_id, "JO", "DOE")
            for person_id in range(num_people)
        ],
    )
    roster_df = licences_df.selectExpr(
        "district_id", "school_year", "person_id AS teacher_id"
    )
    staff_df = derive_columns(
        licences_df,
        fiscal_year="school_year",
        employee_id="person_id",
        name="'DOE, JOE'",
    )
    hits_df = find_name_hits(roster_df, licences_df, staff_df)
    assert (hits_df.count(), select_best_hit_per_name(hits_df).count()) == (
        num_people,
        1,
    )
    assert (
        get_name_matched_teachers(
            derive_columns(staff_df, licence_id="bigint(NULL)"), hits_df
        ).count()
        == num_people
    )
