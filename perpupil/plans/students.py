"""Execution plan for the student stage."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from perpupil.blocks import (
    materialize_blocks,
    join_colocated,
    store_blocks,
    split_by_block_span,
)
from perpupil.buckets import materialize_buckets
from perpupil.classes.weights import SCHOOL_YEAR_KEY, SEAT_ID_COLUMNS, STUDENT_YEAR_KEY
from perpupil.expenses import explainers
from perpupil.functions.demographics import DEMOGRAPHIC_LABELS
from perpupil.functions.text import is_in
from perpupil.operators.groups import (
    BLOCK,
    derive_columns,
    collect_with_limit,
    union_by_name,
    replicate_to_blocks,
)
from perpupil.operators.predicate_index import PROFILE
from perpupil.plans.base import DEFAULTS, Options, Plan, locked_cached_property
from perpupil.plans.classes import ClassPlan
from perpupil.plans.expenses import ExpensePlan
from perpupil.plans.stored import StoredPlan
from perpupil.scratch import materialize, new_scratch_path, scratch_scope
from perpupil.session import run_concurrently
from perpupil.sources.delimited import (
    FILE_ORDER_COLUMNS,
    MAX_FIELDS,
    Export,
    compute_field_coverage,
    sort_in_file_order,
)
from perpupil.sources.inputs import Inputs
from perpupil.sources.mappings import with_district_names
from perpupil.students import allocation, assessments, checks, profiles, services
from perpupil.students.claims import RULE_COLUMNS
from perpupil.students.rules import RuleBook

_EXPORT_FIELDS = [
    "lea_id",
    "lea_code",
    "lea_name",
    *SEAT_ID_COLUMNS,
    *allocation.SPENDING_COLUMNS,
    *DEMOGRAPHIC_LABELS,
    *assessments.RESULT_COLUMNS,
]
# Within a school, seats with equal weights get equal amounts, which compress well only when sorted together.
_EXPORT_ORDER = ["school_year", "school_number", "graded_wgt", "student_id", "row_id"]


class StudentPlan(Plan):
    """Allocates the spending matrix to weighted seats to produce per-seat ``spending``.

    Seat columns are pruned early; ``carry`` lists additional class file columns to keep.
    The seat and expense branches are independent and are built concurrently.
    ``detailed`` is forwarded to ``ExpensePlan``.
    """

    def __init__(
        self,
        inputs: Inputs,
        options: Options = DEFAULTS,
        stored_plan: StoredPlan | None = None,
        carry: Sequence[str] = (),
        detailed: bool = False,
    ) -> None:
        super().__init__(inputs, options)
        self.classes = stored_plan or ClassPlan(inputs, options)
        self.expenses = stored_plan or ExpensePlan(
            inputs, options, self.classes, detailed
        )
        self.carry = carry

    @locked_cached_property
    def rulebook(self) -> RuleBook:
        """Statewide and district-defined category rules."""
        local_df = self.inputs.optional("district_categories")
        return RuleBook(
            self.inputs["spending_categories"],
            None if local_df is None else self.inputs.restrict(local_df),
        )

    @locked_cached_property
    def seats(self) -> DataFrame:
        """Weighted seats with the rules each one matches. Seats are shuffled once, to partition them by block."""
        rulebook = self.rulebook
        local_rules = self.rulebook.local
        seats = self._with_block(self.classes.seats)
        output_cols = {
            *SEAT_ID_COLUMNS,
            *RULE_COLUMNS,
            "teacher_id",
            "inex_class",
            "wgt",
            "wgt_std_c",
            "a_wgtc",
            *self.carry,
            BLOCK,
        }
        predicate_cols = {
            "grade_level",
            *rulebook.tested_with_services,
            *(local_rules.index.fields if local_rules else ()),
        }
        required_cols = {
            *output_cols,
            *predicate_cols,
            *rulebook.bit_columns,
            *self.classes.weight_sources,
            *services.COURSE_GRADE_COLUMNS,
        }
        pruned_df = _select_existing_columns(
            rulebook.with_class_rules(seats), required_cols
        )
        services_df = services.aggregate_services_by_student_year(
            self.inputs["student_services"]
        )
        output_path = new_scratch_path(self.spark, "seats")
        with scratch_scope(self.spark):
            partitioned_df = materialize_blocks(pruned_df, "seats")
            weighted_df = self.classes.with_weights(partitioned_df, services_df)
            enriched_df = services.with_course_grades(
                services.resolve_school_services(weighted_df),
                self.inputs["course_grades"],
            )
            matched_df = rulebook.with_service_rules(enriched_df)
            if local_rules and set(local_rules.index.fields).isdisjoint(
                services.SERVICE_COLUMNS
            ):
                matched_df = local_rules.with_own_rules(matched_df, partitioned_df)
            elif local_rules:
                profiled_df = _select_existing_columns(
                    local_rules.index.with_profile(matched_df), {*output_cols, PROFILE}
                )
                matched_df = local_rules.with_own_rules(
                    materialize_blocks(profiled_df, "seats")
                )
            return store_blocks(
                _select_existing_columns(matched_df, output_cols), output_path
            )

    @locked_cached_property
    def weights(self) -> DataFrame:
        """Total weight per school and rule."""
        return materialize(allocation.aggregate_rule_weights(self.seats), "weights")

    @locked_cached_property
    def weight_spread(self) -> DataFrame:
        """Distribution of each rule's weight across a school's students. Only schools that span blocks are shuffled."""
        single_block_df, multi_block_df = split_by_block_span(
            self.seats, SCHOOL_YEAR_KEY
        )
        enrolment_key = [*SCHOOL_YEAR_KEY, "student_id"]
        spread_dfs = run_concurrently(
            self.spark,
            lambda: checks.weight_spread(
                allocation.aggregate_rule_weights(
                    single_block_df, [BLOCK, *enrolment_key]
                )
            ),
            lambda: checks.weight_spread(
                allocation.aggregate_rule_weights(multi_block_df, enrolment_key)
            ),
        )
        return union_by_name(*spread_dfs)

    @locked_cached_property
    def matrix(self) -> DataFrame:
        """The spending matrix with corrections applied. Accessing it also materializes ``weights`` concurrently."""
        matrix, _ = run_concurrently(
            self.spark, lambda: self.expenses.matrix, lambda: self.weights
        )
        return self.correct("pool", matrix)

    @locked_cached_property
    def pools(self) -> DataFrame:
        """School-level and district-level money pools, with their reporting category."""
        pools = allocation.build_money_pools(self.matrix, self.weights, self.rulebook)
        return materialize(self.correct("reporting_category", pools), "pools")

    @locked_cached_property
    def rates(self) -> DataFrame:
        """Amount per unit of weight for each pool and school."""
        return allocation.join_school_rates(self.pools, self.weights)

    def allocate(self, **measures: str) -> DataFrame:
        """Return seats with allocated amounts for custom measures, each a SQL expression over ``rates``."""
        rate_arrays = allocation.build_rate_arrays(self.rates, **measures)
        return allocation.allocate(self.seats, rate_arrays)

    @locked_cached_property
    def spending(self) -> DataFrame:
        """Seats with their teacher pay and spending totals."""
        return self._spending_with()

    @locked_cached_property
    def local_spending(self) -> DataFrame:
        """``spending`` plus ``local_amount``, the seat's share of district-defined categories."""
        return self._spending_with(local_amount="IF(local, rate, 0)")

    def _spending_with(self, **measures: str) -> DataFrame:
        rate_arrays, seats = run_concurrently(
            self.spark,
            lambda: allocation.build_rate_arrays(
                self.rates, **allocation.SPENDING_MEASURES, **measures
            ),
            lambda: self.classes.with_teacher_pay(self.seats),
        )
        return allocation.compute_seat_spending(allocation.allocate(seats, rate_arrays))

    @locked_cached_property
    def student_spending(self) -> DataFrame:
        """Per-seat spending with student-year and class totals and labels, and the matched rules."""
        return self.student_spending_in_blocks.drop(BLOCK)

    @locked_cached_property
    def student_spending_in_blocks(self) -> DataFrame:
        """``student_spending`` with the block column. Spending and labels are co-partitioned, so neither is shuffled."""
        totals_df, labels = run_concurrently(
            self.spark, lambda: self._totalled, lambda: self.classes.labels_in_blocks
        )
        labels = labels.drop("district_id")
        labelled_df = join_colocated(totals_df, labels)
        return labelled_df.select(
            *SEAT_ID_COLUMNS,
            *allocation.SPENDING_COLUMNS,
            "all_nocd",
            *labels.columns[1:],
            *RULE_COLUMNS,
        )

    @locked_cached_property
    def parent_categories(self) -> DataFrame:
        """Annual amount per student for every statewide or district-defined reporting category."""
        reporting_names = sorted(
            {
                *self.rulebook.reporting_names,
                *self._names_in("district_categories", "tc_name"),
            }
        )
        return allocation.parent_categories(self.rates, self.seats, reporting_names)

    @locked_cached_property
    def explainers(self) -> DataFrame:
        """Category explainers for each district, using the district's own and falling back to the state's."""
        return explainers.merge_explainers(
            self.correct("pool", self.expenses.matrix), *self._explanations
        )

    @locked_cached_property
    def explainer_gaps(self) -> DataFrame:
        """Spending that is not covered by an explainer."""
        return explainers.explainer_gaps(
            self.correct("pool", self.expenses.matrix), *self._explanations
        )

    @locked_cached_property
    def profiles(self) -> DataFrame:
        """Year-by-year resource profile of each student, across all selected districts."""
        pruned_df = self._with_block(self.classes.seats).select(
            "row_id", BLOCK, *profiles.SEAT_ATTRIBUTE_COLUMNS
        )
        spending, attributes = run_concurrently(
            self.spark,
            lambda: self.spending,
            lambda: materialize_blocks(pruned_df, "facts"),
        )
        return profiles.build_resource_profiles(spending, attributes)

    @locked_cached_property
    def grand_totals(self) -> DataFrame:
        """Reconciliation of the spending matrix against the amounts allocated to seats."""
        return checks.grand_totals(self.spending, self.matrix, self.weights)

    @locked_cached_property
    def export(self) -> Export:
        """The seat-level export for the statewide database.

        The field list may also include any class row column or reporting category.
        """
        fields = self._export_fields
        census_df = with_district_names(self.seats, self.inputs["districts"])
        return Export(self._export_rows(fields, census_df), fields, census_df)

    @locked_cached_property
    def money_columns(self) -> dict[str, str]:
        """The export's category subcodes in sorted order, mapped to their list: 'district' (preferred) or 'charter'.

        The district list defaults to all statewide categories. Categories defined by any district are added
        to it. Charter-only categories are 0 in every row.
        """
        district_subcodes = self.rulebook.subcodes
        fields = self._listed_fields
        if self.inputs.has("district_category_list"):
            district_subcodes = self._names_in("district_category_list", "subcode")
        charter_cols = dict.fromkeys(
            self._names_in("charter_category_list", "subcode", fields), "charter"
        )
        return dict(
            sorted(
                (
                    charter_cols
                    | dict.fromkeys(
                        [*district_subcodes, *self._local_columns], "district"
                    )
                ).items()
            )
        )

    @locked_cached_property
    def export_coverage(self) -> DataFrame:
        """Report of the standard and class file fields the export keeps or drops, and requested fields that are missing."""
        available_fields = [
            *_EXPORT_FIELDS,
            *self.money_columns,
            *self.inputs["class_file"].columns,
        ]
        return compute_field_coverage(
            self._export_rows([*available_fields, *self._export_fields]),
            available_fields,
            self._export_fields,
        )

    @locked_cached_property
    def _listed_fields(self) -> Sequence[str] | None:
        return self.options.class_fields or self.inputs.field_list("class_fields")

    @locked_cached_property
    def _export_fields(self) -> Sequence[str]:
        return self._listed_fields or [*_EXPORT_FIELDS, *self.money_columns]

    @locked_cached_property
    def _local_columns(self) -> set[str]:
        return self._names_in("district_categories", "subcode", self._listed_fields)

    @property
    def _explanations(self) -> tuple[DataFrame, DataFrame]:
        return self.inputs["spending_categories"], self.inputs["district_explainers"]

    def _names_in(
        self, table: str, column: str, allowed_names: Sequence[str] | None = None
    ) -> set[str]:
        """Collect distinct values from an optional table for use as column names, limited to ``MAX_FIELDS``."""
        if not self.inputs.has(table):
            return set()
        names_df = (
            self.inputs[table]
            .filter(
                is_in(column, allowed_names)
                if allowed_names
                else f"{column} IS NOT NULL"
            )
            .select(column)
        )
        return {
            name
            for (name,) in collect_with_limit(
                names_df.distinct(), MAX_FIELDS, f"columns named by {table}"
            )
        }

    def _export_rows(
        self, fields: Sequence[str], census_df: DataFrame | None = None
    ) -> DataFrame:
        """Return seats with ``lea_code``, all categories and the ``fields`` that exist; in file order if given ``census_df``."""
        district_subcodes = [
            subcode
            for subcode, list_name in self.money_columns.items()
            if list_name == "district"
        ]
        totals_df, attributes, category_rates = run_concurrently(
            self.spark,
            lambda: self._totalled,
            lambda: self._published_facts(fields),
            lambda: self._beside_seats(
                allocation.build_category_rates(self.rates, district_subcodes)
            ),
        )
        df = with_district_names(
            join_colocated(totals_df, attributes), self.inputs["districts"]
        )
        base_cols = [
            column for column in df.columns if column in {*fields, "lea_code", BLOCK}
        ]

        reporting_names = {
            *self.rulebook.reporting_names,
            *self._names_in("district_categories", "tc_name", fields),
        }
        reporting_cols = sorted(
            reporting_names.intersection(fields).difference(base_cols)
        )
        if measures := allocation.build_reporting_measures(reporting_cols):
            df = allocation.allocate(
                df, allocation.build_rate_arrays(self.rates, **measures)
            )
        amount_exprs = allocation.category_amount_exprs(
            district_subcodes, self._local_columns, self.rulebook
        )
        category_exprs = [
            f"{amount_exprs.get(subcode, '0D')} AS category_{i}"
            for i, subcode in enumerate(self.money_columns)
        ]
        if census_df is not None:
            df, base_cols = sort_in_file_order(df, census_df, _EXPORT_ORDER), list(
                dict.fromkeys([*base_cols, *FILE_ORDER_COLUMNS])
            )
        # Use a shuffle hash join because, unlike a sort-merge join, it preserves the row order here.
        wide_df = df.join(
            category_rates.hint("shuffle_hash"), [BLOCK, *SCHOOL_YEAR_KEY], "left"
        )
        return wide_df.selectExpr(*base_cols, *measures, *category_exprs).toDF(
            *base_cols, *reporting_cols, *self.money_columns
        )

    def _beside_seats(self, category_rates: DataFrame) -> DataFrame:
        return materialize_buckets(
            replicate_to_blocks(category_rates, self.seats, SCHOOL_YEAR_KEY),
            BLOCK,
            "prices",
        )

    def _with_block(self, seats: DataFrame) -> DataFrame:
        return seats if BLOCK in seats.columns else self.classes.blocks.assign(seats)

    @locked_cached_property
    def _totalled(self) -> DataFrame:
        """Seat spending with group totals. Amounts compress poorly, so they are stored once and totals are joined on read."""
        spending = self.spending.select(
            *SEAT_ID_COLUMNS, *RULE_COLUMNS, *allocation.SEAT_AMOUNT_COLUMNS, BLOCK
        )
        spending = materialize_blocks(spending, "spending")
        # The database also expects the total excluding capital outlay under the alias all_nocd.
        return derive_columns(
            allocation.with_group_totals(spending), all_nocd="total_expense_c"
        )

    def _class_rows(self, fields: Sequence[str]) -> DataFrame:
        """Return seats for standard fields, or full class rows if ``fields`` may need columns the class stage adds."""
        standard_fields = {*_EXPORT_FIELDS, *self.money_columns}
        return (
            self.classes.seats
            if standard_fields.issuperset(fields)
            else self.classes.class_rows
        )

    def _published_facts(self, fields: Sequence[str]) -> DataFrame:
        labelled_df = derive_columns(
            assessments.label_test_results(self._with_block(self._class_rows(fields))),
            **DEMOGRAPHIC_LABELS,
        )
        extra_cols = {*fields, BLOCK} - {
            *SEAT_ID_COLUMNS,
            *RULE_COLUMNS,
            *assessments.RESULT_COLUMNS,
        }
        attributes = assessments.propagate_test_results(
            labelled_df,
            keep=[column for column in labelled_df.columns if column in extra_cols],
        )
        return materialize_blocks(attributes.drop(*STUDENT_YEAR_KEY), "facts")


def _select_existing_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    return df.select(*(name for name in df.columns if name in columns))
