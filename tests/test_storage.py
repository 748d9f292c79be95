"""Tests for reading inputs and for publishing, overwriting and exporting results."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame

from perpupil import files, session
from perpupil.errors import InputError
from perpupil.scratch import materialize, scratch_scope
from perpupil.session import run_concurrently
from perpupil.sources.delimited import Export, read_field_list, write_export
from perpupil.sources.inputs import Inputs
from perpupil.sources.results import Results, Table
from tests.rough_data import EDGE_CASE_TEXTS
from tests.support import make_df, collect_tuples, write_inputs

NOTES_SCHEMA = "text STRING, district_id BIGINT, n INT"
DISTRICTS = [(1, "AAAA", "A Schools", "A", "5"), (2, "BBBB", "B Schools", "B", "10")]


@pytest.fixture
def results(spark, tmp_path) -> Results:
    return Results(spark, str(tmp_path / "out"))


@pytest.mark.parametrize(
    "table",
    [Table("notes"), Table("notes", by_district=True), Table("notes", "csv", True)],
)
def test_publish_overwrites_only_given_districts_even_when_empty(spark, results, table):
    results.publish(
        {
            table: make_df(
                spark, NOTES_SCHEMA, [("old", 1, 1), ("old", 2, 2), ("old", 3, 3)]
            )
        },
        [1, 2, 3],
    )
    results.publish({table: make_df(spark, NOTES_SCHEMA, [("new", 2, 4)])}, [2, 3])
    assert collect_tuples(results.read(results.table("notes"))) == [
        ("new", 2, 4),
        ("old", 1, 1),
    ]
    results.publish({table: make_df(spark, NOTES_SCHEMA, [])}, [1, 2])
    assert collect_tuples(results.read(table)) == []
    assert results.read(table).columns == ["text", "district_id", "n"]


def test_publish_is_atomic_on_failure(spark, results):
    first_table = Table("first")
    second_table = Table("second")
    old_df = make_df(spark, NOTES_SCHEMA, [("old", 1, 1)])
    new_df = make_df(spark, NOTES_SCHEMA, [("new", 1, 1)])
    results.publish({first_table: old_df, second_table: old_df}, [1])
    with pytest.raises(ZeroDivisionError):
        results.publish({first_table: new_df, second_table: lambda: 1 / 0}, [1])
    assert (
        collect_tuples(results.read(first_table), "text")
        == collect_tuples(results.read(second_table), "text")
        == [("old",)]
    )


def test_read_distinguishes_unpublished_district_from_empty_one(spark, results):
    with pytest.raises(FileNotFoundError):
        results.read(Table("notes"))
    results.publish({Table("notes"): make_df(spark, NOTES_SCHEMA, [])}, [1])
    with pytest.raises(FileNotFoundError, match=r"\[2\]"):
        results.read(Table("notes"), covering=[1, 2])


def test_runs_published_by_another_writer_are_visible(spark, results):
    table = Table("notes")
    other_store = Results(spark, results.folder)
    results.publish(
        {table: make_df(spark, NOTES_SCHEMA, [("ours", 1, 1), ("ours", 2, 2)])}, [1, 2]
    )
    other_store.publish({table: make_df(spark, NOTES_SCHEMA, [("theirs", 2, 3)])}, [2])
    assert collect_tuples(results.read(table)) == [("ours", 1, 1), ("theirs", 2, 3)]
    assert results.next_run_no() == 3


def test_folder_is_superseded_once_no_district_references_it(spark, results):
    table = Table("notes")
    empty_df = make_df(spark, NOTES_SCHEMA, [])
    results.publish({table: empty_df}, [1, 2])
    first_run_dir = results.current_folders(table)[1]
    results.publish({table: empty_df}, [1])
    assert results.superseded_folders() == []
    results.publish({table: empty_df}, [2])
    assert results.superseded_folders() == [first_run_dir]
    assert Path(first_run_dir).exists()


def test_reading_export_with_embedded_delimiter_raises_instead_of_shifting_columns(
    spark, results
):
    table = Table("export", "export")
    schema = "lea_id BIGINT, lea_code STRING, text STRING, amount DOUBLE"
    df = make_df(spark, schema, [(1, "0001", '"quoted"', 1.5), (2, "BBBB", "a|2", 2.5)])
    for district_id in (1, 2):
        district_df = df.filter(f"lea_id = {district_id}")
        results.publish(
            {table: Export(district_df, df.columns, census=district_df)}, [district_id]
        )
    assert collect_tuples(results.read(table, covering=[1])) == [
        (1, "0001", '"quoted"', 1.5)
    ]
    with pytest.raises(SparkRuntimeException, match="Broken export line"):
        results.read(table).select("amount").collect()


def test_inputs_tune_session_only_on_open_and_preserve_case_mapping(spark, tmp_path):
    new_session = spark.newSession()
    original_conf = new_session.conf.getAll
    Inputs(new_session, write_inputs(tmp_path)).for_district_ids([1])
    assert new_session.conf.getAll == original_conf
    Inputs.open(new_session, str(tmp_path))
    assert new_session.sql("SELECT upper('\u2c5f')").first()[0] == "\u2c2f"


def test_csv_round_trip_preserves_values(spark, results):
    table = Table("notes", "csv", by_district=True)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "007",
        "#hash",
        "cr\rinside",
        "both\r\ninside",
        '"',
    ]
    df = make_df(spark, NOTES_SCHEMA, [(text, 1, n) for n, text in enumerate(texts)])
    results.publish({table: df}, [1])
    assert collect_tuples(results.read(table)) == collect_tuples(df)


def test_export_files_are_unquoted_and_each_start_with_header(spark, tmp_path):
    large_district_rows = [("AAAA", n, None) for n in range(300)]
    df = make_df(
        spark,
        "lea_code STRING, n INT, text STRING",
        [*large_district_rows, ("BBBB", None, ' a|b "c"\nd ')],
    )
    write_export(
        Export(df, ["text", "n"], census=df),
        str(tmp_path / "export"),
        rows_per_file=100,
    )

    (small_district_file,) = tmp_path.glob("export/district=bbbb/*.txt")
    assert small_district_file.read_text() == 'text|n\n a|b "c"\nd |\n'
    lines_per_file = [
        path.read_text().splitlines()
        for path in tmp_path.glob("export/district=aaaa/*.txt")
    ]
    assert [lines[0] for lines in lines_per_file] == ["text|n"] * 3
    assert sorted(line for lines in lines_per_file for line in lines[1:]) == sorted(
        f"|{n}" for n in range(300)
    )


def test_export_keeps_full_precision_and_normalises_negative_zero(spark, tmp_path):
    df = make_df(
        spark,
        "lea_code STRING, a DOUBLE, b DOUBLE, c DOUBLE",
        [("AAAA", -0.0, None, 1 / 3)],
    )
    write_export(Export(df, ["a", "b", "c"], census=df), str(tmp_path / "export"))
    (file,) = tmp_path.glob("export/*/*.txt")
    assert file.read_text() == f"a|b|c\n0.0||{1 / 3}\n"


def test_export_raises_on_missing_field(spark, tmp_path):
    (tmp_path / "fields.csv").write_text("type,field\nint,n\ntext,colour\n")
    fields = read_field_list(spark, str(tmp_path / "fields.csv"))
    assert fields == ["n", "colour"]
    df = make_df(spark, "lea_code STRING, n INT", [("AAAA", 1)])
    with pytest.raises(ValueError, match="lacks the fields: colour"):
        write_export(Export(df, fields, census=df), str(tmp_path / "export"))


def test_district_filter_keeps_statewide_account_chart_rows(spark, tmp_path):
    chart_rows = [
        {"row_no": 1, "sheet": "program", "code": 1},
        {"row_no": 2, "sheet": "district_program", "code": 1, "district_id": 1},
        {"row_no": 3, "sheet": "district_program", "code": 1, "district_id": 2},
    ]
    inputs = Inputs(
        spark, write_inputs(tmp_path, districts=DISTRICTS, account_chart=chart_rows)
    )
    assert inputs.district_ids == (1, 2)
    filtered_inputs = inputs.for_districts(["BBBB"])
    assert collect_tuples(filtered_inputs["account_chart"], "row_no") == [(1,), (3,)]
    assert collect_tuples(filtered_inputs["districts"], "district_id") == [(2,)]
    with pytest.raises(InputError, match="ZZZZ"):
        inputs.for_districts(["AAAA", "ZZZZ"])


def test_validation_reports_only_missing_required_tables_and_columns(spark, tmp_path):
    inputs = Inputs(spark, write_inputs(tmp_path))

    def drop_column(table: str, column: str) -> None:
        pq.write_table(
            pq.read_table(inputs.path(table)).drop_columns(column), inputs.path(table)
        )

    drop_column("payroll", "licence_id")
    inputs.validate()
    assert collect_tuples(inputs["course_grades"], "gpa_points") == []
    drop_column("ledger", "total")
    with pytest.raises(InputError, match="table ledger lacks total"):
        inputs.validate()
    with pytest.raises(InputError, match="table payroll is missing"):
        Inputs(spark, str(tmp_path / "elsewhere")).validate()


def test_reference_table_loads_from_csv_and_preserves_leading_zeros(spark, tmp_path):
    csv_path = tmp_path / "location_crosswalk.csv"
    inputs = Inputs(spark, str(tmp_path))
    csv_path.write_text(
        'row_no,district_id,location_code,school,school_level\n1,2,007,"Oak, Upper",\n'
    )
    inputs.validate(["location_crosswalk"])
    assert collect_tuples(inputs["location_crosswalk"]) == [
        (1, 2, "007", "Oak, Upper", None)
    ]
    csv_path.write_text("row_no,district_id,location_code,school\n")
    with pytest.raises(InputError, match="lacks school_level"):
        inputs.validate(["location_crosswalk"])


def test_shuffle_partitions_scale_with_input_size_unless_set_explicitly(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.shuffle.partitions"
    input_dir = write_inputs(tmp_path)
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 1)
    configured_session = spark.newSession()
    default_session = spark.newSession()
    configured_session.conf.set(conf_key, 3)
    default_session.conf.unset(conf_key)
    partition_counts = [
        int(Inputs.open(s, input_dir).spark.conf.get(conf_key))
        for s in (configured_session, default_session)
    ]
    assert partition_counts == [3, (tmp_path / "class_file.parquet").stat().st_size]


def test_intermediate_tables_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert _get_input_dir(materialize(spark.range(3), "numbers")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_scratch_scope_cleans_up_only_its_own_intermediate_tables(spark):
    outer_dir = _get_input_dir(materialize(spark.range(3), "outside"))
    with scratch_scope(spark):
        (scoped_dir,) = run_concurrently(
            spark, lambda: _get_input_dir(materialize(spark.range(3), "inside"))
        )
        assert scoped_dir.exists()
    assert outer_dir.exists() and not scoped_dir.exists()


def _get_input_dir(df: DataFrame) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file:")).parent
