"""Ingest district payroll CSV files into a single typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from perpupil import files
from perpupil.errors import InputError
from perpupil.functions.accounts import parse_account_codes, is_account_number
from perpupil.functions.text import is_in
from perpupil.operators.groups import derive_columns, collect_with_limit
from perpupil.scratch import scratch_scope
from perpupil.sources.inputs import MAX_DISTRICTS
from perpupil.sources.results import Results, Table
from perpupil.sources.split_csv import read_csv_in_splits

# Input file schema, in column order. Districts that do not record licences omit licence_id.
SCHEMA_WITH_LICENCES = {
    "line_id": "BIGINT",
    "fiscal_year": "INT",
    "employee_id": "STRING",
    "licence_id": "BIGINT",
    "name": "STRING",
    "account_no": "STRING",
    "description": "STRING",
    "amount": "DECIMAL(18,2)",
}
SCHEMA_WITHOUT_LICENCES = {
    name: dtype for name, dtype in SCHEMA_WITH_LICENCES.items() if name != "licence_id"
}

PAYROLL = Table("payroll", by_district=True)
ACCOUNT_PROBLEMS = Table("payroll_account_problems")

_SUBFOLDER_EXPR = "substring_index(substring_index(file, '/', -2), '/', 1)"
_DISTRICT_CODE_EXPR = f"substring_index({_SUBFOLDER_EXPR}, '=', -1)"


def ingest_payroll(input_dir: str, districts: DataFrame, results: Results) -> None:
    """Ingest the payroll files in ``input_dir`` and report lines with invalid account numbers.

    Each district has a subfolder named ``<code>`` or ``district_code=<code>``, whose files overwrite its existing
    payroll. All lines are retained, even those with a ``problem``. The schema is selected from each file's header.
    Multiline fields are supported, and large files are still read in parallel.
    """
    spark = results.spark
    paths = files.list_data_files(spark, input_dir)
    district_codes = {path.split("/")[-2].rpartition("=")[2] for path in paths}
    ids_by_code = dict(
        collect_with_limit(
            districts.select("district_code", "district_id"), MAX_DISTRICTS, "districts"
        )
    )
    if unknown_codes := sorted(district_codes - ids_by_code.keys()):
        raise InputError(
            f"Payroll was delivered under unknown district codes: {', '.join(unknown_codes)}"
        )

    district_ids = [ids_by_code[code] for code in district_codes]
    with scratch_scope(spark):
        lines = read_csv_in_splits(
            spark, paths, [SCHEMA_WITH_LICENCES, SCHEMA_WITHOUT_LICENCES]
        )
        lines = derive_columns(lines, district_code=_DISTRICT_CODE_EXPR)
        with_district_id = lines.join(
            districts.select("district_code", "district_id"), "district_code", "left"
        )
        payroll = flag_account_problems(
            with_district_id.select(
                "line_id", "district_id", *list(SCHEMA_WITH_LICENCES)[1:]
            )
        )
        results.publish({PAYROLL: payroll}, district_ids)
    problems = (
        results.read(PAYROLL)
        .filter(is_in("district_id", district_ids))
        .filter("problem IS NOT NULL")
    )
    results.publish({ACCOUNT_PROBLEMS: problems}, district_ids)


def flag_account_problems(payroll: DataFrame) -> DataFrame:
    """Add ``problem``: the reason an object code cannot be parsed from the account number, or null if it can."""
    return derive_columns(
        payroll,
        problem=f"""CASE
            WHEN account_no IS NULL THEN 'no_account'
            WHEN NOT {is_account_number("account_no")} THEN 'bad_layout'
            WHEN {parse_account_codes()["u_object"]} IS NULL THEN 'bad_object'
        END""",
    )
