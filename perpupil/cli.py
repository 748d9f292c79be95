"""Trace school districts' spending down to the students it serves."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from perpupil.analysis import queries as analysis_queries
from perpupil.analysis.corrections import correction_impact
from perpupil.classes import queries as class_queries
from perpupil.errors import InputError
from perpupil.expenses import queries as expense_queries
from perpupil.payroll import intake as payroll_intake
from perpupil.payroll import queries as payroll_queries
from perpupil.payroll.reconciliation import rebuild_shared_check
from perpupil.plans.base import Options
from perpupil.plans.expenses import ExpensePlan
from perpupil.plans.jobs import (
    EXPENSES,
    JOBS,
    build_profiles,
    detect_changed_inputs,
    load_database,
    rebuild_spending_matrix,
    run_jobs,
)
from perpupil.plans.restatement import restate_spending
from perpupil.plans.students import StudentPlan
from perpupil.plans.summaries import open_findings, run_summary
from perpupil.session import build_session
from perpupil.sources.database import load_report
from perpupil.sources.delimited import read_field_list
from perpupil.sources.inputs import Inputs
from perpupil.sources.results import Results
from perpupil.streaming import intake, repeats, totals
from perpupil.streaming.plumbing import await_all, read_upload_stream
from perpupil.students import queries as student_queries

# Registers every public function in each stage's ``queries`` module by name.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        payroll_queries,
        class_queries,
        expense_queries,
        student_queries,
        analysis_queries,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

MAX_DISPLAY_ROWS = 50


def run(args: argparse.Namespace) -> None:
    """Run the payroll, class, expense and student jobs, skipping those that are up to date."""
    inputs = _inputs(args).for_districts(args.district)
    results = _results(args)
    if args.stored_payroll:
        inputs = inputs.with_tables(payroll=results.read(payroll_intake.PAYROLL))
    options = Options(
        use_licence_ids=not args.ignore_licence_ids,
        reclassify_benefits=args.reclassify_benefits,
        mend_entities=args.mend_entities,
        depreciate=args.depreciate,
        expense_fields=args.expense_fields
        and read_field_list(inputs.spark, args.expense_fields),
        class_fields=args.class_fields
        and read_field_list(inputs.spark, args.class_fields),
    )
    completed_jobs = run_jobs(
        inputs, results, options, args.job or tuple(JOBS), args.redo
    )
    for job, districts in completed_jobs.items():
        print(f"{job}: done for {len(districts)} districts")
    if not completed_jobs:
        print("Nothing was due.")


def changes(args: argparse.Namespace) -> None:
    """Show the districts whose input data has changed since the jobs last read it."""
    changed_inputs = detect_changed_inputs(
        _inputs(args).for_districts(args.district), _results(args)
    )
    _write_or_show(
        changed_inputs.filter("size(changed_tables) > 0").orderBy("district_id"), args
    )


def restate(args: argparse.Namespace) -> None:
    """Recompute stored seat costs after late ledger uploads and record the changes per student."""
    inputs = _inputs(args).for_districts(args.district)
    results = _results(args)
    district_years = restate_spending(
        inputs, results, Options(depreciate=args.depreciate)
    )
    print(
        f"Restated {len(district_years)} years of {len({district_id for district_id, _ in district_years})} districts."
    )


def matrix(args: argparse.Namespace) -> None:
    """Rebuild only the spending matrix after a late ledger upload."""
    inputs = _inputs(args).for_districts(args.district)
    results = _results(args)
    inputs.validate(EXPENSES.all_input_tables)
    rebuild_spending_matrix(
        inputs, results, results.next_run_no(), Options(depreciate=args.depreciate)
    )


def load_payroll(args: argparse.Namespace) -> None:
    """Load the districts' payroll CSV files into the output folder."""
    payroll_intake.ingest_payroll(
        args.deliveries, _inputs(args)["districts"], _results(args)
    )


def load_exports(args: argparse.Namespace) -> None:
    """Load the current export files into the statewide tables and show what was loaded and rejected."""
    inputs = _inputs(args).for_districts(args.district)
    database = Results(inputs.spark, args.database)
    load_database(inputs, _results(args), database)
    _write_or_show(load_report(database).orderBy("district_id", "table_name"), args)


def profiles(args: argparse.Namespace) -> None:
    """Write each student's yearly spending, needs and outcomes, linked across districts."""
    build_profiles(_results(args))


def export_fields(args: argparse.Namespace) -> None:
    """Show which expense columns the export's field list selects or drops, and which fields are missing."""
    inputs = _inputs(args).for_districts(args.district)
    options = Options(
        expense_fields=args.expense_fields
        and read_field_list(inputs.spark, args.expense_fields)
    )
    _write_or_show(ExpensePlan(inputs, options, detailed=True).export_coverage, args)


def class_export_fields(args: argparse.Namespace) -> None:
    """Show which seat columns the class export's field list selects or drops, and which fields are missing."""
    inputs = _inputs(args).for_districts(args.district)
    options = Options(
        class_fields=args.class_fields
        and read_field_list(inputs.spark, args.class_fields)
    )
    _write_or_show(StudentPlan(inputs, options).export_coverage, args)


def watch(args: argparse.Namespace) -> None:
    """Stream ledger and payroll uploads, keeping the ingestion tables and running totals up to date."""
    inputs, results = _inputs(args), _results(args)
    ledger, payroll = (
        read_upload_stream(inputs, table, args.files_per_batch)
        for table in ("ledger", "payroll")
    )
    await_all(
        *intake.start_ingestion(ledger, results, args.every),
        totals.start_spending_totals(
            ledger, inputs["account_chart"], results, args.every
        ),
        totals.start_reconciliation(payroll, ledger, results, args.every),
        totals.start_code_register(
            ledger, inputs["account_chart"], results, args.every
        ),
        repeats.start_duplicate_detection(ledger, results, args.every),
    )


def check(args: argparse.Namespace) -> None:
    """Count each district's failed checks and data quality issues; exit with status 1 if there are any."""
    findings = open_findings(_results(args))
    if findings.isEmpty():
        print("All checks passed.")
        return
    _write_or_show(findings.orderBy("district_id", "report"), args)
    raise SystemExit(1)


def summary(args: argparse.Namespace) -> None:
    """Show input spending and the amount allocated to students per district and year."""
    _write_or_show(
        run_summary(_results(args)).orderBy("district_id", "school_year"), args
    )


def show(args: argparse.Namespace) -> None:
    """Show or export the current rows of a stored table."""
    results = _results(args)
    _write_or_show(results.read(results.table(args.table)), args)


def folders(args: argparse.Namespace) -> None:
    """Print the current folder of each district partition of a stored table, for external readers."""
    results = _results(args)
    partition_folders = results.current_folders(results.table(args.table))
    for partition in sorted(
        partition_folders,
        key=lambda partition: (
            partition if isinstance(partition, tuple) else (partition,)
        ),
    ):
        print(partition, partition_folders[partition], sep="\t")


def superseded(args: argparse.Namespace) -> None:
    """Print the folders superseded by later runs, which can be archived or deleted."""
    for folder in _results(args).superseded_folders():
        print(folder)


def rebuild_check(args: argparse.Namespace) -> None:
    """Rebuild the shared payroll check from the per-district copies."""
    rebuild_shared_check(_results(args))


def corrections(args: argparse.Namespace) -> None:
    """Show how district corrections move spending between categories."""
    _write_or_show(
        correction_impact(_inputs(args).for_districts(args.district)).filter(
            "moved != 0"
        ),
        args,
    )


def query(args: argparse.Namespace) -> None:
    """Compute one result or report directly from the input tables."""
    _write_or_show(QUERIES[args.name](build_session(), args.input), args)


def list_queries(_: argparse.Namespace) -> None:
    """List the results and reports that the query command can compute."""
    for name, query_fn in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("perpupil").setLevel(logging.INFO)
    try:
        args.command(args)
    except (InputError, FileNotFoundError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _inputs(args: argparse.Namespace) -> Inputs:
    return Inputs.open(build_session(), args.input)


def _results(args: argparse.Namespace) -> Results:
    return Results(build_session(), args.output)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.to:
        df.write.parquet(args.to)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=40)


_ARGUMENTS = {
    "input": {"help": "folder of the input tables"},
    "output": {"help": "folder of the results"},
    "database": {"help": "folder of the statewide tables"},
    "deliveries": {
        "help": "folder with a subfolder of CSV files for each district code"
    },
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "a name that list-queries prints",
    },
    "table": {"help": "name of a table in the output folder"},
    "--district": {
        "action": "append",
        "metavar": "CODE",
        "help": "only this district; may be repeated",
    },
    "--job": {
        "action": "append",
        "choices": JOBS,
        "help": "only this job; may be repeated",
    },
    "--redo": {"action": "store_true", "help": "also run what is up to date"},
    "--stored-payroll": {
        "action": "store_true",
        "help": "take payroll from what load-payroll stored",
    },
    "--ignore-licence-ids": {
        "action": "store_true",
        "help": "find all teachers by name",
    },
    "--reclassify-benefits": {
        "action": "store_true",
        "help": "benefits follow pay that is wholly non-instructional",
    },
    "--mend-entities": {
        "action": "store_true",
        "help": "give each student, course and school its commonest facts",
    },
    "--depreciate": {
        "action": "store_true",
        "help": "add yearly depreciation to the spending matrix",
    },
    "--expense-fields": {"metavar": "CSV", "help": "field list of the expense export"},
    "--class-fields": {"metavar": "CSV", "help": "field list of the class export"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep looking at this interval, such as '10 minutes'",
    },
    "--files-per-batch": {
        "type": int,
        "metavar": "N",
        "help": "work through a backlog this many files at a time",
    },
    "--to": {
        "metavar": "FOLDER",
        "help": "write all rows as Parquet to this new folder instead of showing the first",
    },
}

_JOB_OPTIONS = [
    "--ignore-licence-ids",
    "--reclassify-benefits",
    "--mend-entities",
    "--depreciate",
    "--expense-fields",
    "--class-fields",
]

_COMMANDS = {
    run: [
        "input",
        "output",
        "--district",
        "--job",
        "--redo",
        "--stored-payroll",
        *_JOB_OPTIONS,
    ],
    changes: ["input", "output", "--district", "--to"],
    restate: ["input", "output", "--district", "--depreciate"],
    matrix: ["input", "output", "--district", "--depreciate"],
    load_payroll: ["deliveries", "input", "output"],
    load_exports: ["input", "output", "database", "--district", "--to"],
    profiles: ["output"],
    export_fields: ["input", "--district", "--expense-fields", "--to"],
    class_export_fields: ["input", "--district", "--class-fields", "--to"],
    watch: ["input", "output", "--every", "--files-per-batch"],
    check: ["output", "--to"],
    summary: ["output", "--to"],
    show: ["table", "output", "--to"],
    folders: ["table", "output"],
    superseded: ["output"],
    rebuild_check: ["output"],
    corrections: ["input", "--district", "--to"],
    query: ["name", "input", "--to"],
    list_queries: [],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="perpupil", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
