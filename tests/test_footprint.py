"""Tests for the jobs' per-seat disk footprint in shuffles, sorts, scratch tables and exports."""

from __future__ import annotations

import gzip
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from perpupil import blocks, files
from perpupil.blocks import BlockPartitioner, materialize_blocks, split_by_block_span
from perpupil.classes.weights import SCHOOL_YEAR_KEY
from perpupil.operators.groups import BLOCK
from perpupil.plans import stored
from perpupil.plans.classes import ClassPlan
from perpupil.plans.students import StudentPlan
from perpupil.plans.tables import CLASS_ROWS, SEAT_LABELS
from perpupil.scratch import new_scratch_path, scratch_scope
from perpupil.sources.delimited import Export, write_export
from perpupil.sources.inputs import Inputs
from perpupil.sources.results import Results
from perpupil.students.allocation import parent_categories, aggregate_rule_weights
from perpupil.students.checks import weight_spread
from perpupil.students.services import with_course_grades
from tests import tiny_state
from tests.support import assert_same_rows, collect_dicts, collect_tuples, write_inputs


@pytest.fixture
def state(spark, tmp_path, configure):
    """Disable automatic broadcast joins and return a factory for tiny-state inputs with table overrides."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return lambda **overrides: Inputs(
        spark, write_inputs(tmp_path / "inputs", **tiny_state.tables() | overrides)
    )


@pytest.fixture
def passing(capsys):
    """Return a function that collects the input columns of all physical plan operators of a given type."""

    def get_input_columns(df: DataFrame, operator: str) -> set[str]:
        df.explain("formatted")
        input_lines = re.findall(rf"\) {operator}\nInput (.*)", capsys.readouterr().out)
        return set(re.findall(r"(\w+)#", " ".join(input_lines)))

    return get_input_columns


@pytest.fixture
def block_tables(monkeypatch) -> list[dict[str, str]]:
    """Record the column types of each table materialized in blocks, in write order."""
    written_schemas = []
    original_write = blocks.write_buckets

    def write_buckets_spy(df: DataFrame, *args) -> None:
        written_schemas.append(dict(df.dtypes))
        original_write(df, *args)

    monkeypatch.setattr(blocks, "write_buckets", write_buckets_spy)
    return written_schemas


def find_scratch_tables_with_column(spark: SparkSession, column: str) -> list[str]:
    """Return the sorted labels of the current scope's scratch tables that contain the column."""
    scope_dir = new_scratch_path(spark, "any").rpartition("/")[0]
    table_names = files.names(spark, f"{scope_dir}/*")
    return sorted(
        name.rpartition("-")[0]
        for name in table_names
        if column in spark.read.parquet(f"{scope_dir}/{name}").columns
    )


def test_export_clusters_seats_by_weight(state, tmp_path):
    seats = [
        tiny_state.make_class_row(n, n // 2, n % 2, 71, t_scale=1.0 + n % 2)
        for n in range(8)
    ]
    write_export(
        StudentPlan(state(class_file=seats)).export,
        export_dir := str(tmp_path / "export"),
    )
    (path,) = Path(export_dir).glob("*/*.txt")
    header, *lines = (line.split("|") for line in path.read_text().splitlines())
    assert [int(line[header.index("row_id")]) for line in lines] == [
        0,
        2,
        4,
        6,
        1,
        3,
        5,
        7,
    ]


def test_seat_amounts_are_materialized_once(spark, state):
    with scratch_scope(spark):
        spending_df = StudentPlan(state()).student_spending
        assert find_scratch_tables_with_column(spark, "all_cd") == ["spending"]
        assert collect_tuples(spending_df, "row_id", "teacher_pay_c") == [
            (1, 50_000),
            (2, 50_000),
            (3, 30_000),
            (4, 0),
        ]


def test_only_final_seats_table_remains_on_disk(spark, state):
    with scratch_scope(spark):
        seats_df = StudentPlan(state()).seats
        assert find_scratch_tables_with_column(spark, "row_id") == ["seats"]
        assert collect_tuples(seats_df, "row_id", "wgt") == [
            (1, 0.5),
            (2, 1),
            (3, 0.5),
            (4, 1),
        ]


def test_computing_only_labels_does_not_materialize_wide_class_rows(spark, state):
    with scratch_scope(spark):
        plan = ClassPlan(state())
        labels = collect_tuples(plan.labels_in_blocks.drop(BLOCK))
        assert find_scratch_tables_with_column(spark, "school_course_title") == []
        assert labels == collect_tuples(plan.seat_labels)


def test_weight_spread_is_unchanged_when_school_spans_blocks(state, passing):
    def make_seat(n: int) -> dict:
        overrides = {
            "special_ed": "YNN"[n // 2 % 3],
            "end_student": n // 2 % 7 / 4,
            "start_student": 0.5,
        }
        return tiny_state.make_class_row(
            n,
            n // 2 or None,
            n % 5,
            71,
            school_number=str(max(n // 14, 10)),
            **overrides,
        )

    plan = StudentPlan(state(class_file=[make_seat(n) for n in range(200)]))
    plan.classes.blocks = BlockPartitioner(plan.classes.seats, block_rows=20)
    single_block_df, multi_block_df = split_by_block_span(plan.seats, SCHOOL_YEAR_KEY)
    assert (single_block_df.count(), multi_block_df.count()) == (46, 154)
    assert "student_id" not in passing(
        aggregate_rule_weights(
            single_block_df, [BLOCK, *SCHOOL_YEAR_KEY, "student_id"]
        ),
        "Exchange",
    )
    shuffled_df = weight_spread(
        aggregate_rule_weights(plan.seats, [*SCHOOL_YEAR_KEY, "student_id"])
    )
    assert_same_rows(collect_dicts(plan.weight_spread), collect_dicts(shuffled_df))


def test_profiles_do_not_shuffle_seat_level_rows(state, passing):
    profiles_df = StudentPlan(state()).profiles
    assert "row_id" not in passing(profiles_df, "Exchange")
    assert collect_tuples(profiles_df, "student_id", "seats", "teacher_pay") == [
        (1, 2, 55_000),
        (2, 1, 25_000),
        (3, 1, 0),
    ]


def test_labels_from_multiple_runs_use_bucketed_join(
    spark, state, passing, monkeypatch
):
    inputs = state()
    results = Results.temporary(spark)
    for label, district_ids in (("first", [1, 2]), ("second", [2])):
        seats_df = inputs.for_district_ids(district_ids)["class_file"]
        labels_df = seats_df.selectExpr("row_id", "district_id", f"'{label}' AS label")
        results.publish({CLASS_ROWS: seats_df, SEAT_LABELS: labels_df}, district_ids)
    monkeypatch.setattr(stored, "materialize_blocks", lambda df, label: df)
    block_labels_df = stored.StoredPlan(inputs, results).labels_in_blocks
    assert "label" not in passing(block_labels_df, "Exchange")
    assert collect_tuples(block_labels_df, "row_id", "label") == [
        (1, "first"),
        (2, "first"),
        (3, "first"),
        (4, "second"),
    ]


def test_export_compresses_similar_lines_better_than_fast_gzip(spark, tmp_path):
    amount_exprs = [
        f"IF(hash(id DIV 3, {n}) % 9 = 0, 0, sqrt({n} + id DIV 200)) AS amount_{n}"
        for n in range(60)
    ]
    df = spark.range(2_000).selectExpr(
        "id + 10000 AS row_id", "'AAAA' AS lea_code", *amount_exprs, f"0L AS {BLOCK}"
    )
    df = materialize_blocks(df, "seats")
    write_export(
        Export(df, df.columns[:-1], census=df), str(tmp_path / "export"), plain_cells=0
    )
    (compressed,) = (path.read_bytes() for path in tmp_path.glob("export/*/*.txt.gz"))
    assert len(compressed) < 0.9 * len(
        gzip.compress(gzip.decompress(compressed), compresslevel=3)
    )


@pytest.mark.parametrize("placeholder", [False, True])
def test_grades_are_looked_up_by_student_unless_an_id_spans_many_blocks(
    state, capsys, placeholder
):
    def make_course_key(n: int) -> dict:
        ss_id = -1 if placeholder and n % 3 == 0 else n // 4 or None
        return {"ss_id": ss_id, "core_code": str(n % 5), "teacher_id": n % 2 or None}

    seats = [
        tiny_state.make_class_row(n, n // 4, 1, None, school_number=str(n // 10))
        | make_course_key(n)
        for n in range(200)
    ]
    grades = [
        {
            "district_id": 1,
            "school_year": 2020,
            "gpa_points": n % 7 / 4,
            **make_course_key(n // 2),
        }
        for n in range(300)
    ]
    inputs = state(class_file=seats, course_grades=grades)
    seats_df = inputs["class_file"]
    grades_df = inputs["course_grades"]
    graded_df = with_course_grades(
        materialize_blocks(
            BlockPartitioner(seats_df, block_rows=10).assign(seats_df), "seats"
        ),
        grades_df,
    )
    graded_df.explain("formatted")
    course_exchanges = re.findall(
        r"\) Exchange\nInput .*core_code.*", capsys.readouterr().out
    )
    assert (
        any("gpa_points" not in exchange for exchange in course_exchanges)
        == placeholder
    )
    assert collect_tuples(graded_df, "row_id", "gpa_points") == collect_tuples(
        with_course_grades(seats_df, grades_df), "row_id", "gpa_points"
    )


def test_student_totals_are_unchanged_when_students_span_blocks(state):
    seats = [
        tiny_state.make_class_row(
            n, n // 4 or None, n % 5, 71, school_number=str(100 + n // 10)
        )
        for n in range(60)
    ]
    plan = StudentPlan(state(class_file=seats))
    category_names = ["Buildings", "Supplies"]
    plan.classes.blocks = BlockPartitioner(plan.classes.seats, block_rows=10)
    blockwise_totals = collect_dicts(
        parent_categories(plan.rates, plan.seats, category_names)
    )
    assert sum(row["amount"] for row in blockwise_totals) == pytest.approx(600)
    assert_same_rows(
        blockwise_totals,
        collect_dicts(
            parent_categories(plan.rates, plan.seats.drop(BLOCK), category_names)
        ),
    )


@pytest.mark.parametrize(
    ("field", "value", "copies"), [("special_ed", "Y", 2), ("bus_eligible", "1", 3)]
)
def test_district_rules_materialize_extra_seats_copy_only_for_service_fields(
    state, block_tables, field, value, copies
):
    district_category = {
        "row_no": 1,
        "district_id": 1,
        **tiny_state.make_category("Z01", "Teaching", field, "in", value),
    }
    student_key = {
        "district_id": 1,
        "school_year": 2020,
        "school_number": 100,
        "student_id": 2,
    }
    inputs = state(
        district_categories=[district_category],
        student_services=[{**student_key, "service": "bus", "eligibility": 1}],
    )
    rule_counts_df = StudentPlan(inputs).seats.selectExpr(
        "row_id", "size(rules_by_wgt)"
    )
    assert collect_tuples(rule_counts_df) == [(1, 1), (2, 3), (3, 1), (4, 1)]
    assert len(block_tables) == copies


def test_partitioned_seats_store_rule_matches_as_bitmasks_instead_of_arrays(
    state, block_tables
):
    categories = [
        tiny_state.make_category(f"A{n}", "Teaching", "class_id", "ge", str(100 + n))
        for n in range(130)
    ]
    seats = [tiny_state.make_class_row(n, 1, 99 + n, 71) for n in (0, 1, 63, 64, 130)]
    plan = StudentPlan(state(class_file=seats, spending_categories=categories))
    assert collect_tuples(plan.seats, "row_id", "rules_by_wgt") == [
        (n, list(range(n))) for n in (0, 1, 63, 64, 130)
    ]
    assert not [
        name for name, dtype in block_tables[0].items() if dtype.startswith("array")
    ]


def test_attendance_columns_are_pruned_from_seats_partitioned_for_allocation(
    state, block_tables
):
    assert collect_tuples(StudentPlan(state()).seats, "row_id", "wgt") == [
        (1, 0.5),
        (2, 1),
        (3, 0.5),
        (4, 1),
    ]
    assert not block_tables[0].keys() & {"attendance", "total_membership"}
