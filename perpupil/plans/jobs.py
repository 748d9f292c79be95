"""The four pipeline jobs, and the statewide orchestration that runs them in order.

A job processes the districts selected in its inputs. It reads upstream job outputs from the same
output folder, and publishes its tables, reports and checks together, along with a digest of each
input table it read. Later runs use these digests to detect districts whose inputs have changed.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from perpupil.classes import reports as class_reports
from perpupil.errors import InputError
from perpupil.expenses import reports as expense_reports
from perpupil.functions.text import is_in
from perpupil.operators.groups import aggregate, derive_columns, union_by_name
from perpupil.payroll import reports as payroll_reports
from perpupil.payroll.reconciliation import update_shared_check
from perpupil.plans import tables
from perpupil.plans.base import DEFAULTS, Options
from perpupil.plans.classes import ClassPlan
from perpupil.plans.expenses import ExpensePlan
from perpupil.plans.payroll import PayrollPlan
from perpupil.plans.stored import StoredPlan
from perpupil.plans.students import StudentPlan
from perpupil.scratch import materialize, scratch_scope
from perpupil.session import run_concurrently
from perpupil.sources import schemas
from perpupil.sources.database import load_export
from perpupil.sources.delimited import read_export_lines
from perpupil.sources.digests import content_digests, differences
from perpupil.sources.inputs import Inputs, collect_district_ids
from perpupil.sources.results import Outputs, Results, Table
from perpupil.students import checks, services
from perpupil.students.profiles import build_resource_profiles

log = logging.getLogger(__name__)

JOB_DURATION_MESSAGE = "The %s job took %.1f seconds"

_CATEGORY_EXPLAINER_TABLES = ["spending_categories", "district_explainers"]


@dataclass(frozen=True)
class Job:
    """A pipeline stage packaged as a restartable unit of work.

    Attributes:
        name: job name used on the command line and in the run log.
        outputs: callable that returns the tables to publish.
        input_tables: input tables the job reads, in addition to the district master list and the corrections.
        earlier_tables: upstream job outputs the job reads.
        option_names: options that affect the job's output.
        shared_by_all: callable that hashes any other cross-district input that affects a district's output.
    """

    name: str
    outputs: Callable[[Inputs, Results, Options], Outputs]
    input_tables: Sequence[str]
    earlier_tables: Sequence[Table] = ()
    option_names: Sequence[str] = ()
    shared_by_all: Callable[[Inputs], int | None] = lambda inputs: None

    @property
    def all_input_tables(self) -> set[str]:
        """The names of all input tables the job reads."""
        return {*self.input_tables, "districts", *schemas.CORRECTION_TABLES}

    @property
    def inputs_read(self) -> Table:
        """The table that stores the input digests for each district's current results."""
        return Table(f"{self.name}_inputs")

    def run(
        self,
        inputs: Inputs,
        results: Results,
        options: Options = DEFAULTS,
        digests: DataFrame | None = None,
    ) -> None:
        """Publish the job's tables for the selected districts, then mark the job as finished.

        Digests are computed first, so input that arrives during the run leaves the job pending.
        """
        fingerprint = self._basis(inputs, options)
        with scratch_scope(inputs.spark):
            job_digests = self._own_digests(inputs, results, digests)
            results.publish(
                {
                    **self.outputs(inputs, results, options),
                    self.inputs_read: job_digests,
                },
                inputs.district_ids,
            )
        results.mark_finished(self.name, inputs.district_ids, fingerprint)

    def due(
        self,
        inputs: Inputs,
        results: Results,
        options: Options = DEFAULTS,
        digests: DataFrame | None = None,
    ) -> tuple[int, ...]:
        """Return the districts with no finished run, or whose inputs, options or upstream tables have since changed."""
        fingerprint = self._basis(inputs, options)
        finished_runs = results.finished_runs(self.name)
        stale_ids = self.outdated(inputs, results, digests, self.earlier_tables)
        return tuple(
            d
            for d in inputs.district_ids
            if d in stale_ids or finished_runs[d].finished[self.name] != fingerprint
        )

    def outdated(
        self,
        inputs: Inputs,
        results: Results,
        digests: DataFrame | None,
        upstream_tables: Sequence[Table],
    ) -> set[int]:
        """Return the districts with no finished run since their inputs or any of ``upstream_tables`` changed."""
        finished = results.finished_runs(self.name)
        source_runs = [
            results.current_runs(table)
            for table in (self.inputs_read, *upstream_tables)
        ]
        up_to_date_ids = {
            district
            for district in finished.keys() & inputs.district_ids
            if all(
                district in runs
                and runs[district].versions[district] < finished[district].name
                for runs in source_runs
            )
        }
        if up_to_date_ids:
            up_to_date_ids -= set(
                collect_district_ids(self.changes(inputs, results, digests))
            )
        return set(inputs.district_ids) - up_to_date_ids

    def changes(
        self, inputs: Inputs, results: Results, digests: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``district_id`` and ``source`` table of each input that has changed since the job last read it."""
        current = self._own_digests(inputs, results, digests)
        stored_ids = results.current_runs(self.inputs_read).keys() & inputs.district_ids
        return differences(
            (
                results.read(self.inputs_read, covering=stored_ids)
                if stored_ids
                else current.limit(0)
            ),
            current,
        )

    def _own_digests(
        self, inputs: Inputs, results: Results, digests: DataFrame | None
    ) -> DataFrame:
        if digests is None:
            return content_digests(inputs, results, self.all_input_tables)
        return inputs.restrict(digests).filter(is_in("source", self.all_input_tables))

    def _basis(self, inputs: Inputs, options: Options) -> str:
        option_values = {
            name: getattr(options, name) or inputs.field_list(name)
            for name in self.option_names
        }
        return json.dumps({**option_values, "shared": self.shared_by_all(inputs)})


def payroll_outputs(inputs: Inputs, results: Results, options: Options) -> Outputs:
    """Clean payroll, match teachers, flag instructional pay and update the shared ledger check."""
    plan = PayrollPlan(inputs, options)
    flagged_df, _ = run_concurrently(
        inputs.spark,
        lambda: plan.flagged,
        lambda: update_shared_check(inputs, results, results.next_run_no()),
    )
    return {
        tables.FLAGGED_PAYROLL: flagged_df,
        tables.TEACHER_PAY_PROFILE: lambda: plan.profile,
        tables.TEACHER_ID_CROSSWALK: lambda: plan.crosswalk,
        tables.UNMATCHED_TEACHERS: lambda: plan.unmatched,
        tables.DUPLICATE_MATCHES: lambda: plan.duplicates,
        tables.PAY_OUTLIERS: lambda: payroll_reports.pay_outliers(plan.profile),
        tables.PAYROLL_CHECKS: lambda: payroll_reports.integrity_checks(
            inputs["payroll"], flagged_df, plan.profile
        ),
    }


def class_outputs(inputs: Inputs, results: Results, options: Options) -> Outputs:
    """Compute seat weights, apply teacher exclusions and allocate teacher pay to seats."""
    plan = ClassPlan(inputs, options, StoredPlan(inputs, results))
    crosswalk = inputs["location_crosswalk"]
    return {
        **{tables.ENTITY_TABLES[name]: df for name, df in plan.entities.items()},
        tables.CLASS_ROWS: lambda: plan.class_rows,
        tables.SEAT_LABELS: lambda: plan.seat_labels,
        tables.TEACHER_PAY: lambda: plan.teacher_pay,
        tables.FINAL_PAYROLL: lambda: plan.final_payroll,
        tables.CLASS_DASHBOARD: lambda: plan.dashboard,
        tables.UNMAPPED_SCHOOLS: lambda: class_reports.unmapped_schools(
            plan.seats, crosswalk
        ),
        tables.UNMAPPED_HOME_SCHOOLS: lambda: class_reports.find_unmapped_home_schools(
            plan.seats, crosswalk
        ),
        tables.EXCLUSION_CHECKS: lambda: plan.exclusion_check,
        tables.TEACHER_PAY_CHECKS: lambda: plan.conservation,
    }


def expense_outputs(inputs: Inputs, results: Results, options: Options) -> Outputs:
    """Categorise all transactions to build the spending matrix and the expense export."""
    plan = ExpensePlan(inputs, options, StoredPlan(inputs, results), detailed=True)
    account_chart = inputs["account_chart"]
    crosswalk = inputs["location_crosswalk"]
    return {
        tables.SPENDING_MATRIX: lambda: plan.matrix,
        tables.NEW_CODES: lambda: expense_reports.new_codes(plan.categorised),
        tables.NEW_LOCATIONS: lambda: expense_reports.new_locations(plan.categorised),
        tables.UNMAPPED_LOCATIONS: lambda: expense_reports.unmapped_locations(
            plan.categorised, crosswalk
        ),
        tables.UNCATEGORISED_SPENDING: lambda: expense_reports.uncategorised(
            plan.transactions
        ),
        tables.DUPLICATE_DESCRIPTIONS: lambda: expense_reports.duplicate_descriptions(
            plan.transactions, account_chart
        ),
        **expense_export_outputs(plan),
    }


def expense_export_outputs(plan: ExpensePlan) -> Outputs:
    """Return the expense export, plus reports on data the database would reject or has no explainer for."""
    categories = plan.inputs["spending_categories"]
    explainers = plan.inputs["district_explainers"]
    return {
        tables.EXPENSE_EXPORT: lambda: plan.export,
        tables.INCOMPLETE_EXPENSES: lambda: expense_reports.find_incomplete_lines(
            plan.export.rows
        ),
        tables.OWN_CATEGORIES: lambda: expense_reports.own_categories(
            plan.transactions, categories
        ),
        tables.UNEXPLAINED_SUBCODES: lambda: expense_reports.unexplained_subcodes(
            plan.export.rows, categories, explainers
        ),
    }


def student_outputs(inputs: Inputs, results: Results, options: Options) -> Outputs:
    """Allocate the spending matrix to seats, validate the allocation and build the class export."""
    plan = StudentPlan(inputs, options, StoredPlan(inputs, results))
    student_records = inputs["student_services"], inputs["course_grades"]
    return {
        tables.STUDENT_SPENDING: lambda: plan.student_spending_in_blocks,
        tables.MONEY_POOLS: lambda: plan.pools,
        tables.RULE_WEIGHTS: lambda: plan.weights,
        tables.CLASS_EXPORT: lambda: plan.export,
        tables.RULE_COVERAGE: lambda: checks.check_rule_coverage(
            plan.matrix, plan.weights, plan.rulebook
        ),
        tables.RECORD_MATCHES: lambda: services.count_record_matches(
            plan.classes.seats, *student_records
        ),
        tables.EXPLAINERS: lambda: plan.explainers,
        tables.EXPLAINER_GAPS: lambda: plan.explainer_gaps,
        tables.UNALLOCATED_MONEY: lambda: checks.find_unallocated_money(
            plan.pools, plan.weights
        ),
        tables.GRAND_TOTAL_CHECKS: lambda: plan.grand_totals,
    }


def _hash_local_subcodes(inputs: Inputs) -> int | None:
    """Hash the subcodes defined by any district, since each one becomes a column in every district's export."""
    if not inputs.has("district_categories"):
        return None
    return (
        inputs["district_categories"]
        .selectExpr("bit_xor(DISTINCT xxhash64(subcode))")
        .first()[0]
    )


PAYROLL = Job(
    "payroll",
    payroll_outputs,
    input_tables=["class_file", "payroll", "ledger", "licences", "account_chart"],
    option_names=["use_licence_ids", "reclassify_benefits"],
)
CLASSES = Job(
    "classes",
    class_outputs,
    input_tables=[
        "class_file",
        "teacher_exclusions",
        "location_crosswalk",
        "entity_corrections",
    ],
    earlier_tables=[tables.FLAGGED_PAYROLL, tables.TEACHER_PAY_PROFILE],
    option_names=["mend_entities"],
)
EXPENSES = Job(
    "expenses",
    expense_outputs,
    input_tables=[
        "ledger",
        "location_crosswalk",
        "account_chart",
        "district_filings",
        *_CATEGORY_EXPLAINER_TABLES,
    ],
    earlier_tables=[tables.FINAL_PAYROLL],
    option_names=["depreciate", "expense_fields"],
)
STUDENTS = Job(
    "students",
    student_outputs,
    input_tables=[
        "student_services",
        "course_grades",
        "district_categories",
        *_CATEGORY_EXPLAINER_TABLES,
        *schemas.CATEGORY_LISTS,
    ],
    earlier_tables=[tables.CLASS_ROWS, tables.SPENDING_MATRIX],
    option_names=["class_fields"],
    shared_by_all=_hash_local_subcodes,
)
JOBS = {job.name: job for job in (PAYROLL, CLASSES, EXPENSES, STUDENTS)}


def run_jobs(
    inputs: Inputs,
    results: Results,
    options: Options = DEFAULTS,
    job_names: Sequence[str] = tuple(JOBS),
    redo: bool = False,
) -> dict[str, tuple[int, ...]]:
    """Run the named jobs in pipeline order for their pending districts, and return those districts by job.

    An interrupted run resumes where it stopped, and rerunning a job invalidates its downstream jobs. ``redo``
    forces the named jobs to run, which is required after changing hooks or the rules in this library.
    """
    if unknown_names := set(job_names) - JOBS.keys():
        raise InputError(f"Unknown jobs: {', '.join(sorted(unknown_names))}")
    jobs = [job for job in JOBS.values() if job.name in job_names]
    with scratch_scope(inputs.spark):
        return _run_pending_jobs(
            jobs,
            inputs,
            results,
            options,
            _get_validated_digests(jobs, inputs, results),
            redo,
        )


def detect_changed_inputs(
    inputs: Inputs, results: Results, digests: DataFrame | None = None
) -> DataFrame:
    """Return each selected district with its ``changed_tables``: inputs that differ from what some job last read."""
    digests = (
        _get_validated_digests(list(JOBS.values()), inputs, results)
        if digests is None
        else digests
    )
    changes = (job.changes(inputs, results, digests) for job in JOBS.values())
    combined_df = union_by_name(inputs["districts"].select("district_id"), *changes)
    return aggregate(
        combined_df, ["district_id"], changed_tables="sort_array(collect_set(source))"
    )


def refresh(inputs: Inputs, results: Results, options: Options = DEFAULTS) -> DataFrame:
    """Run all pending jobs, and return each district with its ``changed_tables`` and a ``rerun`` flag."""
    jobs = list(JOBS.values())
    digests = _get_validated_digests(jobs, inputs, results)
    changes_df = materialize(
        detect_changed_inputs(inputs, results, digests), "changed-deliveries"
    )
    districts_by_job = _run_pending_jobs(
        jobs, inputs, results, options, digests, redo=False
    )
    return derive_columns(
        changes_df,
        rerun=is_in("district_id", sorted(set().union(*districts_by_job.values()))),
    )


def _get_validated_digests(
    jobs: Sequence[Job], inputs: Inputs, results: Results
) -> DataFrame:
    table_names = {table for job in jobs for table in job.all_input_tables}
    inputs.validate(table_names)
    return content_digests(inputs, results, table_names)


def _run_pending_jobs(
    jobs: Sequence[Job],
    inputs: Inputs,
    results: Results,
    options: Options,
    digests: DataFrame,
    redo: bool,
) -> dict[str, tuple[int, ...]]:
    districts_by_job = {}
    for job in jobs:
        district_ids = (
            inputs.district_ids if redo else job.due(inputs, results, options, digests)
        )
        if district_ids:
            log.info("Running the %s job for %d districts", job.name, len(district_ids))
            start_time = time.perf_counter()
            job.run(inputs.for_district_ids(district_ids), results, options, digests)
            log.info(JOB_DURATION_MESSAGE, job.name, time.perf_counter() - start_time)
            districts_by_job[job.name] = district_ids
        else:
            log.info("The %s job is up to date", job.name)
    return districts_by_job


def rebuild_spending_matrix(
    inputs: Inputs, results: Results, run_no: int, options: Options = DEFAULTS
) -> None:
    """Rebuild only the spending matrix, e.g. after a late ledger upload, and tag the new rows with ``run_no``."""
    with scratch_scope(inputs.spark):
        matrix = ExpensePlan(inputs, options, StoredPlan(inputs, results)).matrix
        results.publish(
            {tables.SPENDING_MATRIX: derive_columns(matrix, run_no=str(run_no))},
            inputs.district_ids,
        )


def run_student_job_standalone(
    inputs: Inputs, results: Results, options: Options = DEFAULTS
) -> None:
    """Publish the upstream tables the student job and its restatements need, skipping reports, then run the job."""
    plan = StudentPlan(inputs, options)
    upstream_outputs = {
        tables.CLASS_ROWS: lambda: plan.classes.class_rows,
        tables.SEAT_LABELS: lambda: plan.classes.seat_labels,
        tables.FINAL_PAYROLL: lambda: plan.classes.final_payroll,
        tables.SPENDING_MATRIX: lambda: plan.expenses.matrix,
    }
    with scratch_scope(inputs.spark):
        results.publish(upstream_outputs, inputs.district_ids)
    STUDENTS.run(inputs, results, options)


def publish_explainers(
    inputs: Inputs, results: Results, options: Options = DEFAULTS
) -> DataFrame:
    """Build, publish and return only the merged district explainers, e.g. for review before a full run."""
    results.publish(
        {tables.EXPLAINERS: StudentPlan(inputs, options).explainers},
        inputs.district_ids,
    )
    return results.read(tables.EXPLAINERS, covering=inputs.district_ids)


def publish_padded_export(
    inputs: Inputs, results: Results, options: Options = DEFAULTS
) -> DataFrame:
    """Build and publish only the class export, then read it back to report which amount columns are padding."""
    plan = StudentPlan(inputs, options)
    results.publish({tables.CLASS_EXPORT: plan.export}, inputs.district_ids)
    lines = read_export_lines(
        inputs.spark, plan.export.schema, results.latest_folder(tables.CLASS_EXPORT)
    )
    used_categories = checks.find_categories_in_use(plan.pools, plan.weights)
    return checks.build_padding_report(
        lines,
        plan.export.fields,
        plan.money_columns,
        used_categories,
        inputs["districts"],
    )


def load_database(inputs: Inputs, results: Results, database: Results) -> None:
    """Overwrite the selected districts' rows in both statewide tables with their current export files."""
    districts = inputs["districts"]
    tasks = (
        partial(load_export, database, name, results, table, districts)
        for name, table in tables.EXPORTS.items()
    )
    run_concurrently(inputs.spark, *tasks)


def build_profiles(results: Results) -> None:
    """Build and publish student profiles from stored results. Runs statewide because students change districts."""
    profiles = build_resource_profiles(
        results.read(tables.STUDENT_SPENDING), results.read(tables.CLASS_ROWS)
    )
    results.publish(
        {tables.STUDENT_PROFILES: profiles}, results.finished_runs(STUDENTS.name)
    )
