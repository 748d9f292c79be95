"""Tests that streaming output matches batch output despite out-of-order uploads and mid-run failures."""

from __future__ import annotations

from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from perpupil.cli import main
from perpupil.sources.results import Results, Table
from perpupil.sql_definitions import build_statement
from perpupil.streaming import intake, queries, repeats, totals
from perpupil.streaming.plumbing import upsert
from perpupil.streaming.sightings import OCCURRENCE_TABLES
from tests.support import (
    assert_same_rows,
    make_df,
    collect_dicts,
    run_sql,
    collect_tuples,
)

STREAM_OUTPUT_READERS = {
    "stream_ledger_intake": intake.upload_summary,
    "stream_spending_totals": lambda results: results.read(totals.SPENDING_TOTALS),
    "stream_payroll_reconciliation": lambda results: results.read(
        totals.COMPENSATION_TOTALS
    ),
    "stream_new_account_codes": lambda results: results.read(
        totals.ACCOUNT_CODE_REGISTER
    ),
    "stream_repeated_postings": lambda results: results.read(
        repeats.DUPLICATE_POSTINGS
    ).drop("fiscal_year"),
}


@pytest.fixture(scope="module")
def watched(spark, rough, tmp_path_factory) -> Results:
    """Return the results of running all streams three times. Rows arrive out of order and the second run crashes."""
    upload_dir = tmp_path_factory.mktemp("uploads")
    results = Results(spark, str(tmp_path_factory.mktemp("out")))
    pq.write_table(
        pq.read_table(f"{rough}/account_chart.parquet"),
        upload_dir / "account_chart.parquet",
    )

    def upload_shard(table: str, shard: int) -> None:
        arrow_table = pq.read_table(f"{rough}/{table}.parquet")
        (upload_dir / f"{table}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            arrow_table.take(list(range(shard, len(arrow_table), 3))),
            upload_dir / f"{table}.parquet" / f"{shard}.parquet",
        )

    def run_streams() -> None:
        main(["watch", str(upload_dir), results.folder])

    original_publish = Results.publish

    def publish_then_crash(*args) -> None:
        original_publish(*args)
        raise RuntimeError("stopped between storing a batch and recording it as done")

    upload_shard("ledger", 0)
    upload_shard("payroll", 0)
    upload_shard("payroll", 1)
    run_streams()
    upload_shard("ledger", 1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Results, "publish", publish_then_crash)
        run_streams()
    upload_shard("ledger", 2)
    upload_shard("payroll", 2)
    run_streams()
    return results


@pytest.mark.parametrize("name", STREAM_OUTPUT_READERS)
def test_restarted_stream_produces_exactly_once_output(name, watched, rough):
    expected = run_sql(rough, build_statement(name))
    assert expected
    assert_same_rows(collect_dicts(STREAM_OUTPUT_READERS[name](watched)), expected)


@pytest.mark.parametrize("name", STREAM_OUTPUT_READERS)
def test_single_file_stream_matches_batch_output(spark, name, sample):
    assert_same_rows(
        collect_dicts(getattr(queries, name)(spark, sample)),
        run_sql(sample, build_statement(name)),
    )


def test_upsert_rewrites_only_affected_district_year_partitions(spark, tmp_path):
    results = Results(spark, str(tmp_path))
    table = Table("totals")
    schema = "district_id BIGINT, fiscal_year INT, account INT, total INT"
    initial_rows = [(*key, 0) for key in product((1, 2), range(2000, 2020), range(5))]
    upsert(
        make_df(spark, schema, initial_rows),
        results,
        table,
        ["district_id", "fiscal_year", "account"],
    )
    for batch_id in range(1, 7):
        updates_df = make_df(spark, schema, [(1, 2018 + batch_id % 2, 0, batch_id)])
        upsert(updates_df, results, table, ["district_id", "fiscal_year", "account"])
        assert pq.read_table(results.latest_folder(table)).num_rows == 5
    assert results.read(table).count() == len(initial_rows)
    assert collect_tuples(results.read(table).filter("total > 0")) == [
        (1, 2018, 0, 6),
        (1, 2019, 0, 5),
    ]


def test_duplicate_detection_prunes_partitions_of_other_years(spark, tmp_path):
    def process_postings(*postings: tuple[int, int]) -> None:
        schema = "fingerprint BINARY, district_id BIGINT, fiscal_year INT, ledger_id BIGINT, batch_id BIGINT"
        batch_df = make_df(
            spark,
            schema,
            [
                (str(year).encode(), 1, year, ledger_id, 1)
                for year, ledger_id in postings
            ],
        )
        repeats.process_batch(
            batch_df.selectExpr("*", "timestamp(ledger_id) AS loaded_at", "1 AS total"),
            results,
        )

    results = Results(spark, str(tmp_path))
    process_postings((2018, 1), (2019, 2), (2020, 3))
    # Add a corrupt file so that any scan of the 2019 partition fails.
    Path(
        results.latest_folder(OCCURRENCE_TABLES[0]),
        "fiscal_year=2019",
        "unreadable.parquet",
    ).write_text("made up")
    process_postings((2018, 4), (2020, 5))
    assert collect_tuples(
        results.read(repeats.DUPLICATE_POSTINGS), "ledger_id", "original_id"
    ) == [(4, 1), (5, 3)]
