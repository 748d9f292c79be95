"""Plans for the expense stage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from perpupil.expenses import depreciation, lines, matrix, swap
from perpupil.expenses.cascade import (
    RuleCascade,
    ReferenceTables,
    CascadeStep,
    assign_teacher_pay_subcode,
)
from perpupil.functions.money import money_sum
from perpupil.operators.groups import aggregate, derive_columns, union_by_name
from perpupil.plans.base import DEFAULTS, Options, Plan, locked_cached_property
from perpupil.plans.classes import ClassPlan
from perpupil.plans.payroll import PayrollPlan
from perpupil.plans.stored import StoredPlan
from perpupil.scratch import materialize
from perpupil.session import run_concurrently
from perpupil.sources.delimited import Export, compute_field_coverage
from perpupil.sources.inputs import Inputs
from perpupil.sources.mappings import with_district_names


class CategoryPlan(Plan):
    """Assigns a rule-based category to each expense from the ledger and payroll.

    No rule depends on whether an employee is a teacher, so this plan skips the class file and name matching.
    """

    @locked_cached_property
    def ledger(self) -> DataFrame:
        """The ledger with account corrections applied."""
        return self.correct("ledger_account", self.inputs["ledger"])

    @locked_cached_property
    def pay_lines(self) -> DataFrame:
        """The cleaned pay lines, which the rules use to infer employee roles."""
        return PayrollPlan(self.inputs, self.options).cleaned

    @locked_cached_property
    def payroll(self) -> DataFrame:
        """The pay lines as expenses, with a null ``incourse`` flag because their instructional status is unknown."""
        return derive_columns(
            self.pay_lines, total="amount", incourse="CAST(NULL AS INT)"
        )

    @locked_cached_property
    def expenses(self) -> DataFrame:
        """Ledger purchases combined with all of payroll. Purchases are split concurrently with payroll flagging."""
        purchases, payroll = run_concurrently(
            self.spark,
            lambda: swap.split_purchases(self.ledger, self.pay_lines),
            lambda: self.payroll,
        )
        return swap.swap_compensation(purchases, payroll)

    def after(self, step: CascadeStep) -> DataFrame:
        """Return the expenses categorised through ``step``. The cascade and the expenses are prepared concurrently."""
        expenses, _ = run_concurrently(
            self.spark,
            lambda: self.expenses,
            lambda: self._cascade.prepare(through=step),
        )
        return self._cascade.categorise(expenses, through=step)

    @locked_cached_property
    def missing_funds(self) -> DataFrame:
        """Amounts from audited statements for funds that are largely missing from the ledger."""
        return matrix.missing_funds(
            self.inputs["district_filings"], self.inputs["districts"]
        )

    @locked_cached_property
    def _cascade(self) -> RuleCascade:
        chart = self.inputs["account_chart"]
        crosswalk = self.inputs["location_crosswalk"]
        pay_lines, ref_tables = run_concurrently(
            self.spark,
            lambda: self.pay_lines,
            lambda: ReferenceTables.resolve(chart, crosswalk),
        )
        return RuleCascade(
            swap.filter_ledger_purchases(self.ledger),
            pay_lines,
            ref_tables,
            self.inputs.corrections,
        )


class ExpensePlan(CategoryPlan):
    """Builds categorised transactions and the spending ``matrix`` from the ledger and the final payroll.

    A ``detailed`` plan materializes the categorised expenses for exports and reports that read them
    multiple times. Otherwise they are aggregated directly into totals.
    """

    def __init__(
        self,
        inputs: Inputs,
        options: Options = DEFAULTS,
        classes: ClassPlan | StoredPlan | None = None,
        detailed: bool = False,
    ) -> None:
        super().__init__(inputs, options)
        self.classes = classes or ClassPlan(inputs, options)
        self.detailed = detailed

    @locked_cached_property
    def pay_lines(self) -> DataFrame:
        """The class stage's pay lines, which are available before teacher matching completes."""
        return self.classes.pay_lines

    @locked_cached_property
    def payroll(self) -> DataFrame:
        """The pay lines with their final ``incourse`` flag."""
        return self.classes.final_payroll

    @locked_cached_property
    def categorised(self) -> DataFrame:
        """The expenses with their final category."""
        df = assign_teacher_pay_subcode(self.after(CascadeStep.OVERRIDES))
        return (
            materialize(df.select(*lines.LINE_COLUMNS), "categorised")
            if self.detailed
            else df
        )

    @locked_cached_property
    def totals(self) -> DataFrame:
        """The categorised expenses, summed by location, category and fund."""
        return materialize(matrix.aggregate_category_totals(self.categorised), "totals")

    @locked_cached_property
    def depreciation(self) -> DataFrame:
        """Annual capital depreciation by location."""
        spending = materialize(self._spent, "matrix")
        return depreciation.depreciate(
            spending, self.inputs["district_filings"], self.inputs["districts"]
        )

    @locked_cached_property
    def matrix(self) -> DataFrame:
        """The spending to allocate to students, including depreciation if enabled."""
        if not self.options.depreciate:
            return self._spent
        return aggregate(
            union_by_name(self._spent, self.depreciation),
            matrix.MATRIX_KEY,
            total=money_sum("total"),
        )

    @locked_cached_property
    def adjustments(self) -> DataFrame:
        """Adjustment rows that impute the missing funds."""
        return matrix.impute_funds(self.missing_funds, self.categorised)

    @locked_cached_property
    def transactions(self) -> DataFrame:
        """The union of the categorised expenses and the adjustments."""
        return lines.append_adjustments(
            self.categorised, materialize(self.adjustments, "adjustments")
        )

    @locked_cached_property
    def uncategorised(self) -> DataFrame:
        """The transactions without a category. Their adjustments depend only on uncategorised expenses."""
        expenses = materialize(
            self.categorised.filter("subcode IS NULL").select(*lines.LINE_COLUMNS),
            "uncategorised",
        )
        adjustments = matrix.impute_funds(
            self.missing_funds.filter("subcode IS NULL"), expenses
        )
        return lines.append_adjustments(expenses, adjustments)

    @locked_cached_property
    def described(self) -> DataFrame:
        """The transactions with missing account descriptions filled in."""
        return lines.fill_descriptions(self.transactions)

    @locked_cached_property
    def export(self) -> Export:
        """The transaction export for the statewide database. Descriptions are filled in only if one is exported."""
        fields = self._export_fields
        df = (
            self.described
            if set(fields) & set(lines.DESCRIPTION_COLUMNS.values())
            else self.transactions
        )
        return Export(
            self._labelled(df),
            fields,
            with_district_names(self.transactions, self.inputs["districts"]),
        )

    @locked_cached_property
    def export_coverage(self) -> DataFrame:
        """A report of which transaction columns are exported or dropped, and which requested fields are missing."""
        return compute_field_coverage(
            self._labelled(self.described), lines.DELIVERED_COLUMNS, self._export_fields
        )

    @locked_cached_property
    def _export_fields(self) -> Sequence[str]:
        return (
            self.options.expense_fields
            or self.inputs.field_list("expense_fields")
            or lines.EXPORT_FIELDS
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        labelled = self.correct(
            "category_label", lines.label_lines(df, self.inputs["spending_categories"])
        )
        return with_district_names(labelled, self.inputs["districts"])

    @locked_cached_property
    def _spent(self) -> DataFrame:
        adjustments = matrix.impute_funds(self.missing_funds, self.totals)
        return matrix.build_spending_matrix(
            self.totals, adjustments, self.inputs["district_filings"]
        )
