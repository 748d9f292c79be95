"""Data quality reports on new, unmapped, conflicting and uncategorised expense data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from perpupil.expenses import codebook as codes
from perpupil.expenses.lines import DESCRIPTION_COLUMNS
from perpupil.expenses.swap import EXPENSE_ID_COLUMNS
from perpupil.functions.accounts import parse_program_number, starts_with
from perpupil.functions.money import ZERO_MONEY, money_sum
from perpupil.functions.text import is_in
from perpupil.operators.groups import aggregate, derive_columns
from perpupil.sources.mappings import get_chart_sheet, get_program_entries, sites

# Programs whose categories are reviewed manually every year.
CAREER_PROGRAM_RANGE = (6000, 7000)
CHARTER_PROGRAMS = [
    "5551",
    "5619",
    "5842",
    "5845",
    "5846",
    "5863",
    "5910",
    "7625",
    "7626",
]

# District label column for each account segment monitored for new codes.
DISTRICT_SEGMENT_LABELS = {
    "program": "program2",
    "object": "cat2",
    "function": "function2",
}


def summarize_subcode_transitions(categorised: DataFrame) -> DataFrame:
    """Aggregate row counts and totals by default category (from the chart) and final category (after the rules)."""
    return aggregate(
        categorised.withColumnRenamed("subcode", "final_subcode"),
        [
            "district_id",
            "fiscal_year",
            "default_aspect",
            "default_subcode",
            "final_subcode",
        ],
        expense_rows="count(*)",
        total=money_sum("total"),
    )


def new_locations(expenses: DataFrame) -> DataFrame:
    """Return locations used only in the district's latest year, under one label; they may not be in the crosswalk yet."""
    location_usage = expenses.select(
        "district_id", "u_location", "fiscal_year", "org2"
    ).distinct()
    return _filter_new_codes(location_usage, ["u_location"])


def new_codes(categorised: DataFrame) -> DataFrame:
    """Return programs, objects and functions used only in the latest year, ranked by total.

    Only codes with a single combination of description, label and category are included. Their
    ``rule_subcode``, the category before the teacher pay override, has not been reviewed yet.
    """
    stack_args = ", ".join(
        f"'{segment}', CAST(u_{segment} AS STRING), {DESCRIPTION_COLUMNS[f'u_{segment}']}, {label_col}"
        for segment, label_col in DISTRICT_SEGMENT_LABELS.items()
    )
    unpivoted = categorised.selectExpr(
        "district_id",
        f"stack({len(DISTRICT_SEGMENT_LABELS)}, {stack_args}) AS (segment, code, chart_desc, own_label)",
        "fiscal_year",
        "rule_subcode",
        "total",
    )
    usage_key = [
        "district_id",
        "segment",
        "code",
        "fiscal_year",
        "chart_desc",
        "own_label",
        "rule_subcode",
    ]
    new_code_totals = _filter_new_codes(
        aggregate(unpivoted, usage_key, total=money_sum("total")), ["segment", "code"]
    )
    return derive_columns(
        new_code_totals,
        total_rank="rank() OVER (PARTITION BY district_id, segment ORDER BY total DESC)",
    )


def _filter_new_codes(uses: DataFrame, code: list[str]) -> DataFrame:
    """Keep codes that have exactly one row in their district, where that row is from the district's latest year."""
    non_key_fields = ", ".join(
        column for column in uses.columns if column not in ("district_id", *code)
    )
    code_stats = aggregate(
        uses,
        ["district_id", *code],
        uses="count(*)",
        last_used="max(fiscal_year)",
        one_use=f"max(struct({non_key_fields}))",
    )
    with_latest_year = derive_columns(
        code_stats, latest_year="max(last_used) OVER (PARTITION BY district_id)"
    )
    return with_latest_year.filter("uses = 1 AND last_used = latest_year").select(
        "district_id", *code, "one_use.*"
    )


def unmapped_locations(expenses: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return location codes, as recorded on the expenses, that have no match in the crosswalk."""
    location_key = ["district_id", "location_code"]
    location_counts = aggregate(
        expenses.withColumnRenamed("u_location", "location_code"),
        location_key,
        source_rows="count(*)",
    )
    unmatched = location_counts.join(
        sites(crosswalk, "location_code"), location_key, "left_anti"
    )
    return unmatched.selectExpr(
        "district_id", "'expense' AS source", "location_code", "source_rows"
    )


def find_chart_conflicts(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Return programs in use that the district and state charts categorise differently, with their ledger totals."""
    district_programs = get_program_entries(chart, "district_program").filter(
        "in_expense = 1"
    )
    state_programs = get_chart_sheet(
        chart, "program", "u_program", state_subcode="subcode"
    )
    conflicts = district_programs.join(state_programs, "u_program").filter(
        "subcode != state_subcode"
    )
    program_key = ["district_id", "u_program"]
    ledger_totals = aggregate(
        ledger, program_key, ledger_rows="count(*)", total=money_sum("total")
    )
    return conflicts.join(ledger_totals, program_key, "left").selectExpr(
        "row_no",
        *program_key,
        "subcode AS district_subcode",
        "state_subcode",
        "coalesce(ledger_rows, 0) AS ledger_rows",
        f"coalesce(total, {ZERO_MONEY}) AS total",
    )


def build_program_reviews(categorised: DataFrame) -> DataFrame:
    """Sum career programs by default category and charter programs by rule-assigned category, including teacher pay."""
    first, last = CAREER_PROGRAM_RANGE
    flagged = derive_columns(
        categorised,
        career=f"{parse_program_number()} BETWEEN {first} AND {last}",
        charter=is_in("u_program", CHARTER_PROGRAMS),
    )
    review_rows = derive_columns(
        flagged.filter("career OR charter"),
        review="IF(career, 'career', 'charter')",
        p_desc="IF(career, default_p_desc, p_desc)",
        subcode="IF(career, default_subcode, subcode)",
    )
    return aggregate(
        review_rows,
        ["district_id", "review", "u_program", "p_desc", "subcode"],
        total=money_sum("total"),
    )


def find_district_maintenance(expenses: DataFrame) -> DataFrame:
    """Sum maintenance at district-level sites other than maintenance yards, as it may belong to district operations."""
    maintenance = expenses.filter(
        f"subcode = '{codes.MAINTENANCE}' AND site_level = 'District'"
    )
    office_maintenance = derive_columns(
        maintenance, school="coalesce(site_name, '')"
    ).filter("NOT contains(school, 'Maintenance')")
    return aggregate(
        office_maintenance,
        ["district_id", "u_location", "school"],
        total=money_sum("total"),
    )


def find_classroom_overhead(expenses: DataFrame) -> DataFrame:
    """Return spending categorised as support or administration despite having a student-facing function code.

    Later rules recategorise this support spending as instruction, but leave administration for manual review.
    """
    is_teaching = starts_with("u_function", *codes.TEACHING_FUNCTIONS)
    is_student_facing = starts_with(
        "u_function", *codes.TEACHING_FUNCTIONS, codes.STUDENT_SUPPORT_FUNCTION
    )
    is_administration = is_in("subcode", [codes.ADMIN_PAY, codes.ADMIN_PURCHASES])
    return aggregate(
        expenses.filter(
            f"(subcode = '{codes.STUDENT_SUPPORT}' AND {is_teaching}) OR ({is_administration} AND {is_student_facing})"
        ),
        ["district_id", "subcode", "u_program", "u_function", "f_desc"],
        expense_rows="count(*)",
        total=money_sum("total"),
    )


def duplicate_descriptions(lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Return codes with multiple descriptions within a district, excluding programs known to have been redefined.

    Filling null descriptions only copies values within a code, so the result is the same before or after that step.
    """
    stack_args = ", ".join(
        f"'{code_col.removeprefix('u_').title()}', CAST({code_col} AS STRING), {desc_col}"
        for code_col, desc_col in DESCRIPTION_COLUMNS.items()
    )
    stack_expr = f"stack({len(DESCRIPTION_COLUMNS)}, {stack_args}) AS (segment, code, description)"
    unpivoted = lines.selectExpr("district_id", stack_expr)
    distinct_descriptions = unpivoted.filter("description IS NOT NULL").distinct()
    with_counts = derive_columns(
        distinct_descriptions,
        wordings="count(*) OVER (PARTITION BY district_id, segment, code)",
    )
    updated_programs = get_program_entries(chart, "program_update").selectExpr(
        "'Program' AS segment", "u_program AS code"
    )
    return (
        with_counts.filter("wordings > 1")
        .join(updated_programs, ["segment", "code"], "left_anti")
        .select(*unpivoted.columns)
    )


def uncategorised(lines: DataFrame) -> DataFrame:
    """Aggregate uncategorised lines by description and account, before they default to miscellaneous."""
    return aggregate(
        lines.filter("subcode IS NULL"),
        ["district_id", "description", "u_program", "u_function", "u_object"],
        expense_rows="count(*)",
        total=money_sum("total"),
    )


def find_incomplete_lines(lines: DataFrame) -> DataFrame:
    """Return lines with a null location, year or category, which are key columns in the database."""
    incomplete = lines.filter(
        "u_location IS NULL OR fiscal_year IS NULL OR subcode IS NULL"
    )
    return incomplete.select(*EXPENSE_ID_COLUMNS, "u_location", "subcode", "total")


def unexplained_subcodes(
    labelled_lines: DataFrame, categories: DataFrame, district_explainers: DataFrame
) -> DataFrame:
    """Return exported categories with neither a state nor a district explainer. Teacher pay is exempt."""
    category_totals = aggregate(
        labelled_lines.filter(f"subcode != '{codes.TEACHER_PAY}'"),
        ["district_id", "subcode", "expense_category"],
        expense_rows="count(*)",
        total=money_sum("total"),
    )
    without_state_explainer = category_totals.join(
        categories.filter("explainer IS NOT NULL"), "subcode", "left_anti"
    )
    return without_state_explainer.join(
        district_explainers, ["district_id", "subcode"], "left_anti"
    ).select(*category_totals.columns)


def own_categories(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the district-defined categories each district uses: subcodes containing Z, except miscellaneous."""
    district_specific_lines = lines.filter(
        f"contains(subcode, 'Z') AND subcode != '{codes.MISCELLANEOUS}'"
    )
    category_totals = aggregate(
        district_specific_lines,
        ["district_id", "subcode"],
        expense_rows="count(*)",
        total=money_sum("total"),
    )
    labelled = category_totals.join(categories, "subcode", "left")
    return labelled.select(
        "district_id", "subcode", "expense_category", "expense_rows", "total"
    )
