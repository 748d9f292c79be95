"""Tests for physical plans: filter pushdown, column pruning, shuffles, join strategies and codegen method size."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from perpupil.classes.weights import with_seat_weights
from perpupil.expenses.cascade import CascadeStep
from perpupil.expenses.matrix import aggregate_category_totals
from perpupil.plans.classes import ClassPlan
from perpupil.plans.expenses import CategoryPlan
from perpupil.session import JOB_SETTINGS
from perpupil.sources.inputs import Inputs
from perpupil.students.services import aggregate_services_by_student_year
from tests import tiny_state
from tests.support import data_dir, write_inputs


@pytest.fixture
def explain(capsys, configure):
    configure({"spark.sql.adaptive.enabled": "false"})

    def capture_plan(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_class_file_scan_pushes_down_district_filter_and_prunes_columns(
    spark, sample, explain
):
    inputs = Inputs(spark, sample)
    district_id = inputs.district_ids[0]
    plan = explain(
        with_seat_weights(inputs.for_district_ids([district_id])["class_file"]).select(
            "row_id", "wgt"
        )
    )
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    read_schemas = re.findall(r"ReadSchema: .*", plan)
    assert pushed_filters and all(
        f"EqualTo(district_id,{district_id})" in line for line in pushed_filters
    )
    assert max(schema.count(",") + 1 for schema in read_schemas) <= 8


def test_expense_categorisation_skips_class_file_and_stays_within_huge_method_limit(
    spark, tmp_path, explain
):
    inputs = Inputs(spark, write_inputs(tmp_path, **tiny_state.tables()))
    (tmp_path / "class_file.parquet").unlink()
    generated_code = explain(
        aggregate_category_totals(CategoryPlan(inputs).after(CascadeStep.OVERRIDES)),
        "codegen",
    )
    max_method_size = max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))
    )
    assert max_method_size <= int(JOB_SETTINGS["spark.sql.codegen.hugeMethodLimit"])


def test_ledger_is_not_shuffled_when_payroll_exceeds_broadcast_threshold(
    spark, explain, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    plan_lines = explain(
        CategoryPlan(Inputs(spark, data_dir("sf0.01"))).expenses, "simple"
    ).splitlines()
    (ledger_scan_idx,) = [
        i for i, line in enumerate(plan_lines) if "ledger.parquet" in line
    ]
    assert "Union" in plan_lines[1]
    assert not any("Exchange" in line for line in plan_lines[:ledger_scan_idx])


def test_joining_services_adds_no_extra_shuffle_of_seats(
    spark, sample, explain, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inputs = Inputs(spark, sample)
    seats_df = inputs["class_file"]
    services_df = aggregate_services_by_student_year(inputs["student_services"])
    plans = (
        explain(with_seat_weights(seats_df, attributes_df))
        for attributes_df in (None, services_df)
    )
    assert [
        len(re.findall(r"\) Exchange\nInput .*\brow_id#", plan)) for plan in plans
    ] == [2, 2]


def test_seat_level_tables_are_never_broadcast(spark, tmp_path, explain):
    plan = explain(
        ClassPlan(
            Inputs(spark, write_inputs(tmp_path, **tiny_state.tables()))
        ).class_rows,
        "simple",
    )
    assert set(re.findall(r"(\w+Join) \[row_id", plan)) == {"SortMergeJoin"}
