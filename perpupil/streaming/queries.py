"""Entry points that run each streaming query until it has processed all uploads in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perpupil.sources.inputs import Inputs
from perpupil.sources.results import Results
from perpupil.streaming import intake, repeats, totals
from perpupil.streaming.plumbing import await_all, read_upload_stream


def stream_ledger_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ledger uploads and summarize, per upload, the postings accepted and those with an invalid account."""
    inputs = Inputs.open(spark, data_dir)
    results = Results.temporary(spark)
    await_all(*intake.start_ingestion(read_upload_stream(inputs, "ledger"), results))
    return intake.upload_summary(results)


def stream_spending_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals of purchases by location and default category."""
    inputs = Inputs.open(spark, data_dir)
    results = Results.temporary(spark)
    await_all(
        totals.start_spending_totals(
            read_upload_stream(inputs, "ledger"), inputs["account_chart"], results
        )
    )
    return results.read(totals.SPENDING_TOTALS)


def stream_payroll_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running reconciliation of compensation between payroll and the ledger."""
    inputs = Inputs.open(spark, data_dir)
    results = Results.temporary(spark)
    await_all(
        totals.start_reconciliation(
            read_upload_stream(inputs, "payroll"),
            read_upload_stream(inputs, "ledger"),
            results,
        )
    )
    return results.read(totals.COMPENSATION_TOTALS)


def stream_new_account_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register of when each district first used each account code."""
    inputs = Inputs.open(spark, data_dir)
    results = Results.temporary(spark)
    await_all(
        totals.start_code_register(
            read_upload_stream(inputs, "ledger"), inputs["account_chart"], results
        )
    )
    return results.read(totals.ACCOUNT_CODE_REGISTER)


def stream_repeated_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate postings, each with the ID of its original."""
    inputs = Inputs.open(spark, data_dir)
    results = Results.temporary(spark)
    await_all(
        repeats.start_duplicate_detection(read_upload_stream(inputs, "ledger"), results)
    )
    return results.read(repeats.DUPLICATE_POSTINGS).drop("fiscal_year")
