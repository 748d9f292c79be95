"""End-to-end job tests on a tiny state: hand-computed results, resuming after failure and rerunning one district."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from perpupil.cli import main
from perpupil.plans import jobs, tables
from perpupil.plans.base import Options
from perpupil.sources.inputs import Inputs
from perpupil.sources.results import Results
from tests import tiny_state
from tests.support import collect_tuples, write_inputs


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> Inputs:
    return Inputs(
        spark, write_inputs(tmp_path_factory.mktemp("state"), **tiny_state.tables())
    )


@pytest.fixture(scope="module")
def finished(spark, inputs, tmp_path_factory) -> Results:
    """Return the results of a run that failed while the expense job was writing and was then resumed."""
    results = Results(spark, str(tmp_path_factory.mktemp("out")))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(jobs.expense_reports, "new_codes", lambda _: 1 / 0)
        jobs.run_jobs(inputs, results)
    assert list(Path(results.folder).glob("spending_matrix/*/_SUCCESS"))
    assert jobs.run_jobs(inputs, results) == {"expenses": (1, 2), "students": (1, 2)}
    return results


@pytest.fixture
def copy(spark, finished, tmp_path) -> Results:
    """Return a copy of the completed results that a test can safely write to."""
    return Results(spark, str(shutil.copytree(finished.folder, tmp_path / "out")))


def test_allocates_teacher_pay_and_shared_costs_to_every_seat(finished):
    spending = collect_tuples(
        finished.read(tables.STUDENT_SPENDING),
        "row_id",
        "teacher_pay",
        "total_expense_c",
        "all_cd",
    )
    assert spending == [
        (1, 25_000, 25_000 + 500 + 150, 25_650 + 1_250),
        (2, 25_000, 25_000 + 1_000 + 300 + 900, 27_200 + 2_500),
        (3, 30_000, 30_000 + 500 + 150, 30_650 + 1_250),
        (4, None, 70, 70),
    ]


def test_exports_are_partitioned_by_lowercase_district_code_with_same_header(finished):
    paths = Path(finished.folder).glob("class_export/*/*/*.txt")
    lines_by_partition = {
        path.parent.name: path.read_text().splitlines() for path in paths
    }
    assert {
        partition: len(lines) for partition, lines in lines_by_partition.items()
    } == {"district=aaaa": 4, "district=bbbb": 2}
    header, line = lines_by_partition["district=bbbb"]
    assert header == lines_by_partition["district=aaaa"][0]
    assert header.endswith("|D50|F99|L99|U01|Y99") and line.endswith(
        "|0.0|0.0|70.0|0.0|0.0"
    )


def test_completed_jobs_are_skipped_on_rerun(inputs, finished):
    assert jobs.run_jobs(inputs, finished) == {}


def test_changed_table_or_option_invalidates_dependent_jobs(
    spark, inputs, finished, tmp_path
):
    copied_inputs = Inputs(spark, str(shutil.copytree(inputs.folder, tmp_path / "in")))

    def get_due_jobs(**options) -> list[str]:
        return [
            name
            for name, job in jobs.JOBS.items()
            if job.due(copied_inputs, finished, Options(**options))
        ]

    assert get_due_jobs() == []
    assert get_due_jobs(depreciate=True) == ["expenses"]
    updated_dir = write_inputs(tmp_path / "later", teacher_exclusions=[(71, 1, "ALL")])
    shutil.copy(f"{updated_dir}/teacher_exclusions.parquet", copied_inputs.folder)
    assert get_due_jobs() == ["classes"]


def test_refresh_reruns_only_district_with_changed_inputs(
    spark, inputs, copy, tmp_path
):
    assert jobs.EXPENSES.due(
        inputs.with_tables(ledger=inputs["ledger"].filter("total > 1000")), copy
    ) == (1, 2)
    input_tables = {name: rows[::-1] for name, rows in tiny_state.tables().items()}
    input_tables["student_services"] = [(3, 2, 2020, 100, "bus", 1, 1, None)]
    updated_inputs = Inputs(spark, write_inputs(tmp_path / "later", **input_tables))
    runs_before = copy.current_runs(tables.CLASS_EXPORT)

    assert collect_tuples(jobs.refresh(updated_inputs, copy)) == [
        (1, [], False),
        (2, ["student_services"], True),
    ]
    runs_after = copy.current_runs(tables.CLASS_EXPORT)
    assert runs_after[1] == runs_before[1] and runs_after[2] != runs_before[2]
    assert collect_tuples(
        copy.read(tables.RECORD_MATCHES).filter("matched_seats > 0"),
        "district_id",
        "source",
    ) == [(2, "bus")]
    assert jobs.run_jobs(updated_inputs, copy) == {}


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["--district", "NONE"], "Unknown district codes: NONE"),
        (["--job", "classes"], "No finished run has written"),
    ],
)
def test_cli_run_rejects_unknown_district_or_missing_upstream_output(
    inputs, tmp_path, capsys, arguments, message
):
    with pytest.raises(SystemExit, match="2"):
        main(["run", inputs.folder, str(tmp_path), *arguments])
    assert message in capsys.readouterr().err


def test_cli_check_fails_when_reports_have_findings(spark, finished, tmp_path):
    with pytest.raises(SystemExit, match="1"):
        main(["check", finished.folder, "--to", str(tmp_path / "findings")])
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "findings")).filter("district_id = 2"),
        "report",
        "findings",
    ) == [
        ("explainer_gaps", 1),
        ("unexplained_subcodes", 1),
        ("unmapped_locations", 1),
        ("unmapped_schools", 1),
    ]


def test_cli_folders_prints_current_output_paths(finished, capsys):
    main(["folders", "expense_export", finished.folder])
    folders_by_district = dict(
        line.split("\t") for line in capsys.readouterr().out.splitlines()
    )
    assert list(Path(folders_by_district["2"]).glob("district=bbbb/*.txt"))


def test_cli_shows_tables_and_runs_queries(spark, inputs, finished, tmp_path, capsys):
    main(["show", "teacher_id_crosswalk", finished.folder])
    assert "LNAE, ADA" in capsys.readouterr().out
    main(
        [
            "query",
            "teacher_name_match",
            inputs.folder,
            "--to",
            str(tmp_path / "matches"),
        ]
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "matches")), "teacher_id", "match_pass"
    ) == [(71, 14), (72, 9)]
