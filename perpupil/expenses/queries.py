"""Query entry points for the expense stage, each computed from the input tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perpupil.classes.reports import unmapped_schools
from perpupil.expenses import lines, matrix, reports
from perpupil.expenses.cascade import CascadeStep
from perpupil.expenses.swap import EXPENSE_ID_COLUMNS
from perpupil.functions.accounts import ACCOUNT_CODES
from perpupil.operators.groups import union_by_name
from perpupil.plans import jobs, tables
from perpupil.plans.classes import ClassPlan
from perpupil.plans.expenses import CategoryPlan, ExpensePlan
from perpupil.scratch import materialize
from perpupil.sources.inputs import Inputs
from perpupil.sources.results import Results

_DESCRIPTION_COLUMNS = list(lines.DESCRIPTION_COLUMNS.values())


def expense_allocation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the final payroll, run the expense job on it and read the spending matrix back from CSV.

    Returns one row per district, year, location and category. Teacher pay is excluded because it is allocated
    to students through their classes.
    """
    inputs = Inputs.open(spark, data_dir)
    results = Results.temporary(spark)
    results.publish(
        {tables.FINAL_PAYROLL: ClassPlan(inputs).final_payroll}, inputs.district_ids
    )
    jobs.EXPENSES.run(inputs, results)
    return results.read(tables.SPENDING_MATRIX)


def expense_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the expense files and reports for the statewide database, and return the exported rows.

    Returns one row per transaction with its category labels. ``flag_alloc_ex`` marks spending excluded from
    student totals.
    """
    plan = ExpensePlan(Inputs.open(spark, data_dir), detailed=True)
    Results.temporary(spark).publish(
        jobs.expense_export_outputs(plan), plan.inputs.district_ids
    )
    return plan.export.rows.select(*plan.export.fields)


def compensation_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ledger's compensation postings with payroll lines, deduplicating refunds present in both.

    ``ledger_id`` and ``line_id`` identify the source row; a refund matched in both sources has both IDs.
    """
    expenses = ExpensePlan(Inputs.open(spark, data_dir)).expenses
    return expenses.select(
        *EXPENSE_ID_COLUMNS, *ACCOUNT_CODES, "name", "description", "total", "incourse"
    )


def default_subcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every expense with its account descriptions and default category from the state's chart.

    ``default_aspect`` records whether the category came from the program, the object or the function.
    """
    expenses = CategoryPlan(Inputs.open(spark, data_dir)).after(CascadeStep.DEFAULTS)
    return expenses.select(
        *EXPENSE_ID_COLUMNS, "total", *_DESCRIPTION_COLUMNS, "subcode", "default_aspect"
    )


def subcodes_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories after applying the program range, career course and district chart rules."""
    expenses = CategoryPlan(Inputs.open(spark, data_dir)).after(CascadeStep.PROGRAM)
    return expenses.select(
        *EXPENSE_ID_COLUMNS, "u_program", "total", "p_desc", "subcode"
    )


def subcodes_by_role_and_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories after applying the executive, principal, site, transport, food and activities fund rules.

    Separately booked benefits for an executive or principal get the same category as their salary.
    """
    expenses = CategoryPlan(Inputs.open(spark, data_dir)).after(
        CascadeStep.ROLE_AND_PLACE
    )
    return expenses.select(*EXPENSE_ID_COLUMNS, "u_location", "total", "subcode")


def subcodes_general_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories after general instruction is recategorised by function and staff type.

    Districts book cooks, caretakers and counsellors as general instruction, so these staff are identified by
    their salary object codes.
    """
    expenses = CategoryPlan(Inputs.open(spark, data_dir)).after(
        CascadeStep.GENERAL_SALARIES
    )
    return expenses.select(
        *EXPENSE_ID_COLUMNS, "u_function", "u_object", "total", "subcode"
    )


def subcodes_general_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories after general purchases are recategorised by object and supplies are split out."""
    expenses = CategoryPlan(Inputs.open(spark, data_dir)).after(
        CascadeStep.GENERAL_PURCHASES
    )
    return expenses.select(*EXPENSE_ID_COLUMNS, "u_object", "total", "subcode")


def subcodes_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each expense's final category, both before and after the teacher pay override.

    ``rule_subcode`` is the category assigned by the rules, or null if none matched. ``subcode`` overrides it
    with P99 for instructional pay.
    """
    categorised = ExpensePlan(Inputs.open(spark, data_dir)).categorised
    return categorised.select(
        *EXPENSE_ID_COLUMNS, "u_fund", "u_location", "total", "rule_subcode", "subcode"
    )


def fund_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjustments from audited statements for minor funds and debt service largely missing from the ledger.

    Without them, a district that omits school meals from its ledger would appear to spend less than one that
    includes them.
    """
    return ExpensePlan(Inputs.open(spark, data_dir)).adjustments


def expense_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all categorised expenses and fund adjustments, with missing account descriptions filled in."""
    filled_lines = ExpensePlan(Inputs.open(spark, data_dir), detailed=True).described
    return filled_lines.select(
        *EXPENSE_ID_COLUMNS,
        *ACCOUNT_CODES,
        "description",
        "total",
        "subcode",
        *_DESCRIPTION_COLUMNS,
    )


def transport_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split general transport spending across five purposes using the district's filed shares.

    The purposes, such as daily routes and field trips, serve different students.
    """
    inputs = Inputs.open(spark, data_dir)
    return matrix.split_transport(
        ExpensePlan(inputs).categorised, inputs["district_filings"]
    )


def spending_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the matrix pivoted by category, and return one row per location and year with array columns.

    ``subcodes`` lists all of the district's categories, and ``totals`` holds the amount for each, defaulting to 0.
    """
    inputs = Inputs.open(spark, data_dir)
    spending = materialize(ExpensePlan(inputs).matrix, "matrix")
    Results.temporary(spark).publish(
        {tables.WIDE_MATRIX: matrix.pivot_matrix(spending)}, inputs.district_ids
    )
    return matrix.group_matrix_by_location(spending)


def capital_depreciation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual depreciation, allocating the audited amount to locations by their capital spending.

    Depreciation replaces capital outlay in student totals. Without an audited figure, the amount is a
    straight-line estimate from ``capital_base``, as indicated by ``basis``.
    """
    return ExpensePlan(Inputs.open(spark, data_dir)).depreciation


def subcode_transition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the spending that the rules moved from each default category to each final category.

    Returns one row per district, year and category pair. Unchanged pairs are included so the totals reconcile.
    """
    return reports.summarize_subcode_transitions(
        ExpensePlan(Inputs.open(spark, data_dir)).categorised
    )


def new_locations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expense locations that first appear in a district's latest year."""
    return reports.new_locations(CategoryPlan(Inputs.open(spark, data_dir)).expenses)


def unmapped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expense and class locations that are missing from the location crosswalk.

    Site rules cannot apply to these locations until they are added to the crosswalk.
    """
    inputs = Inputs.open(spark, data_dir)
    return union_by_name(
        reports.unmapped_locations(
            CategoryPlan(inputs).expenses, inputs["location_crosswalk"]
        ),
        unmapped_schools(ClassPlan(inputs).seats, inputs["location_crosswalk"]),
    )


def district_chart_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return programs categorised differently by the district and state charts, with their ledger totals."""
    inputs = Inputs.open(spark, data_dir)
    return reports.find_chart_conflicts(inputs["ledger"], inputs["account_chart"])


def program_review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career course and charter program totals by category, for manual review."""
    return reports.build_program_reviews(
        CategoryPlan(Inputs.open(spark, data_dir)).after(CascadeStep.OVERRIDES)
    )


def district_upkeep_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return maintenance spending at district-level sites, before any is recategorised as district operations."""
    return reports.find_district_maintenance(
        CategoryPlan(Inputs.open(spark, data_dir)).after(CascadeStep.ADMINISTRATION)
    )


def overhead_function_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return potentially miscategorised support and administration spending under a teaching or student function."""
    return reports.find_classroom_overhead(
        CategoryPlan(Inputs.open(spark, data_dir)).after(CascadeStep.GENERAL_PURCHASES)
    )


def new_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return programs, objects and functions used only in a district's latest year, with their assigned category.

    ``total_rank`` ranks them by amount within each district and ``segment``, so the largest can be reviewed first.
    """
    expenses = CategoryPlan(Inputs.open(spark, data_dir)).after(CascadeStep.OVERRIDES)
    return reports.new_codes(expenses.withColumnRenamed("subcode", "rule_subcode"))


def duplicate_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account codes that have more than one description within a district.

    The published database expects one description per code.
    """
    plan = CategoryPlan(Inputs.open(spark, data_dir))
    all_lines = lines.append_adjustments(
        plan.after(CascadeStep.PROGRAM), plan.missing_funds
    )
    return reports.duplicate_descriptions(all_lines, plan.inputs["account_chart"])


def uncategorised_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending that no rule categorised, grouped by description and account.

    This spending defaults to miscellaneous; large amounts need a chart entry or a correction.
    """
    return reports.uncategorised(
        ExpensePlan(Inputs.open(spark, data_dir)).uncategorised
    )


def z_codes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district-specific Z categories used by each district, with their current labels and totals.

    The same code has a different meaning in each district, so each needs its own label before export.
    """
    inputs = Inputs.open(spark, data_dir)
    return reports.own_categories(
        ExpensePlan(inputs, detailed=True).transactions, inputs["spending_categories"]
    )
