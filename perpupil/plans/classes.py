"""Plan for the class stage."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame

from perpupil.blocks import BlockPartitioner, materialize_blocks, join_colocated
from perpupil.classes import labels, repair, reports, teacher_pay, weights
from perpupil.classes.entities import ENTITIES
from perpupil.classes.weights import CLASS_FLAGS
from perpupil.operators.groups import BLOCK, derive_columns, left_join
from perpupil.payroll.matching import TEACHER_YEAR_KEY
from perpupil.payroll.pay import LICENCE_COLUMNS, PAY_COLUMNS
from perpupil.plans.base import DEFAULTS, Options, Plan, locked_cached_property
from perpupil.plans.payroll import PayrollPlan
from perpupil.plans.stored import StoredPlan
from perpupil.scratch import materialize
from perpupil.session import run_concurrently
from perpupil.sources.inputs import Inputs

_DASHBOARD_COLUMNS = ["school_course_title", "low_income", "special_ed", "ell_status"]


class ClassPlan(Plan):
    """Builds seats with allocated teacher pay, and ``final_payroll``, from the class file and the payroll stage."""

    def __init__(
        self,
        inputs: Inputs,
        options: Options = DEFAULTS,
        payroll: PayrollPlan | StoredPlan | None = None,
    ) -> None:
        super().__init__(inputs, options)
        self.payroll = payroll or PayrollPlan(inputs, options)

    @locked_cached_property
    def entities(self) -> dict[str, DataFrame]:
        """Student, course and school tables after conflict resolution and corrections, if ``mend_entities`` is set."""
        source_rows = weights.filter_school_age(self.inputs["class_file"])
        corrections = self._entity_corrections
        names = ENTITIES if self.options.mend_entities else ()
        return self._stored_each(
            names,
            lambda name: corrections.apply(
                name, repair.resolve_entity_conflicts(source_rows, name)
            ),
        )

    @locked_cached_property
    def unreviewed_seats(self) -> DataFrame:
        """Class rows for school-age students, after entity-level and then row-level corrections."""
        repaired = self._repaired(weights.filter_school_age(self.inputs["class_file"]))
        return (
            self.correct("class", repaired.drop(BLOCK))
            if "class" in self.inputs.corrections
            else repaired
        )

    @locked_cached_property
    def blocks(self) -> BlockPartitioner:
        """The block partitioner shared by all seat-level tables."""
        return BlockPartitioner(self.unreviewed_seats)

    @locked_cached_property
    def seats(self) -> DataFrame:
        """Seats with their flags after district review, and the ``review_rule`` that set them.

        Review rules can read weights and labels. Neither depends on a flag, so they do not need to be recomputed.
        """
        if "class_review" not in self.inputs.corrections:
            return derive_columns(self.unreviewed_seats, review_rule="bigint(NULL)")
        seats = self._unreviewed_in_blocks
        flags_expr = f"struct({', '.join(CLASS_FLAGS)})"
        seat_weights = weights.with_seat_weights(seats).select(
            "row_id", BLOCK, *weights.WEIGHT_COLUMNS
        )
        weighted, labelled = run_concurrently(
            self.spark,
            lambda: materialize_blocks(seat_weights, "weights"),
            lambda: self._row_labels,
        )
        labelled = join_colocated(
            join_colocated(seats, weighted), labelled.drop("district_id")
        )
        review_input = derive_columns(
            labelled,
            at_home_school="school_number = home_school",
            flags_before=flags_expr,
        )
        reviewed = self.inputs.corrections.apply(
            "class_review", review_input, note="review_rule"
        )
        updates = reviewed.filter(
            f"review_rule IS NOT NULL OR NOT {flags_expr} <=> flags_before"
        )
        key_columns = ["row_id", *{BLOCK} & {*updates.columns}]
        updates = materialize(
            updates.selectExpr(*key_columns, "review_rule", f"{flags_expr} AS flags"),
            "review",
        )
        final_flags = {
            flag: f"IF(flags IS NULL, {flag}, flags.{flag})" for flag in CLASS_FLAGS
        }
        return materialize_blocks(
            derive_columns(left_join(seats, updates, ["row_id"]), **final_flags).drop(
                "flags"
            ),
            "reviewed",
        )

    @locked_cached_property
    def seat_labels(self) -> DataFrame:
        """Each seat's schools and labels."""
        return self._row_labels.drop(BLOCK)

    @locked_cached_property
    def labels_in_blocks(self) -> DataFrame:
        """Block-partitioned seat labels for a single consumer that needs no wide class rows. Shuffles few columns."""
        seats = self.unreviewed_seats
        if BLOCK in seats.columns or "class_review" in self.inputs.corrections:
            return self._row_labels
        label_sources = materialize_blocks(
            self.blocks.assign(seats.select(*labels.LABEL_SOURCE_COLUMNS)),
            "label-sources",
        )
        return labels.seat_labels(label_sources, self.inputs["location_crosswalk"])

    @property
    def weight_sources(self) -> list[str]:
        """The columns, in addition to the seat ids, that are required to compute allocation weights."""
        return weights.CLASS_TIME_COLUMNS

    def with_weights(
        self, seats: DataFrame, student_attributes: DataFrame | None = None
    ) -> DataFrame:
        """Add weights and optional student-year attributes to the full set of seats."""
        return weights.with_seat_weights(seats, student_attributes)

    @locked_cached_property
    def teacher_pay(self) -> DataFrame:
        """The teacher pay profile after exclusions."""
        return teacher_pay.exclude_teachers(
            self.payroll.profile, self.inputs["teacher_exclusions"]
        )

    @locked_cached_property
    def pay_lines(self) -> DataFrame:
        """The same lines as ``final_payroll``, available earlier because they do not require teacher ids or flags."""
        return self.payroll.cleaned

    @locked_cached_property
    def final_payroll(self) -> DataFrame:
        """The payroll passed to the expense stage."""
        teachers = teacher_pay.get_teachers_with_classes(
            self.seats, self.inputs["teacher_exclusions"]
        )
        flagged_lines, teachers_with_classes = run_concurrently(
            self.spark,
            lambda: self.payroll.flagged,
            lambda: materialize(teachers, "teaching"),
        )
        return teacher_pay.finalize_payroll(flagged_lines, teachers_with_classes)

    def with_teacher_pay(
        self, weighted_seats: DataFrame, profile_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Allocate teacher pay across all weighted seats, which must be materialized, and add ``profile_columns``."""
        teachers = self.teacher_pay.select(
            *TEACHER_YEAR_KEY, "excluded", *PAY_COLUMNS, *profile_columns
        )
        teaching_loads = materialize(
            teacher_pay.with_teaching_loads(teachers, weighted_seats), "loads"
        )
        return teacher_pay.allocate_teacher_pay(weighted_seats, teaching_loads)

    @locked_cached_property
    def paid_seats(self) -> DataFrame:
        """Seat ids, weights and allocated teacher pay, without most of the class file columns."""
        seat_weights = self.with_weights(self._seats_in_blocks).select(
            *weights.SEAT_ID_COLUMNS,
            "teacher_id",
            *CLASS_FLAGS,
            *weights.WEIGHT_COLUMNS,
            *_DASHBOARD_COLUMNS,
            BLOCK,
        )
        weighted, _ = run_concurrently(
            self.spark,
            lambda: materialize_blocks(seat_weights, "weights"),
            lambda: self.teacher_pay,
        )
        return teacher_pay.hide_unpaid_classes(
            self.with_teacher_pay(weighted, ["teacher_name", *LICENCE_COLUMNS])
        )

    @locked_cached_property
    def class_rows(self) -> DataFrame:
        """The full class rows with all columns derived in this stage, plus their delivered flags.

        Derived columns are computed on narrow, co-partitioned rows to avoid shuffling the wide ones.
        """
        passthrough_columns = set(self.seats.columns) - {"row_id", BLOCK, *CLASS_FLAGS}
        paid_seats, seat_labels = run_concurrently(
            self.spark, lambda: self.paid_seats, lambda: self._row_labels
        )
        delivered_flags = {f"delivered_{flag}": flag for flag in CLASS_FLAGS}
        enriched = derive_columns(self._seats_in_blocks, **delivered_flags).drop(
            *CLASS_FLAGS
        )
        for derived in (paid_seats, seat_labels):
            enriched = join_colocated(enriched, derived.drop(*passthrough_columns))
        return enriched

    @locked_cached_property
    def dashboard(self) -> DataFrame:
        """The extract for the class dashboard."""
        return labels.build_dashboard_extract(self.paid_seats, self._seats_in_blocks)

    @locked_cached_property
    def exclusion_check(self) -> DataFrame:
        """Reconciliation of instructional payroll against the pay profile, both after exclusions."""
        return reports.reconcile_pay_after_exclusions(
            self.payroll.flagged, self.teacher_pay
        )

    @locked_cached_property
    def conservation(self) -> DataFrame:
        """Reconciliation of allocated teacher pay against instructional payroll."""
        payroll, seats = run_concurrently(
            self.spark, lambda: self.final_payroll, lambda: self.paid_seats
        )
        return reports.reconcile_allocated_pay(payroll, seats)

    @locked_cached_property
    def _unreviewed_in_blocks(self) -> DataFrame:
        seats = self.unreviewed_seats
        return (
            seats
            if BLOCK in seats.columns
            else materialize_blocks(self.blocks.assign(seats), "class-rows")
        )

    @locked_cached_property
    def _row_labels(self) -> DataFrame:
        labelled = labels.seat_labels(
            self._unreviewed_in_blocks, self.inputs["location_crosswalk"]
        )
        return materialize_blocks(labelled, "labels")

    @locked_cached_property
    def _seats_in_blocks(self) -> DataFrame:
        seats = self.seats
        return (
            seats
            if BLOCK in seats.columns
            else derive_columns(self._unreviewed_in_blocks, review_rule="bigint(NULL)")
        )

    @locked_cached_property
    def _entity_corrections(self) -> repair.EntityCorrections:
        return repair.EntityCorrections(self.inputs.optional("entity_corrections"))

    def _repaired(self, seats: DataFrame) -> DataFrame:
        """Update seats from the entity tables. Corrections are applied directly for entities that have no table."""
        entity_tables = self.entities
        corrections = self._entity_corrections
        dtypes = dict(seats.dtypes)
        attributes = set().union(
            *corrections.facts.values(),
            *(ENTITIES[name].facts for name in entity_tables),
        )
        if not attributes:
            return seats

        def get_changes(name: str) -> DataFrame:
            return (
                repair.find_changed_keys(name, entity_tables[name])
                if name in entity_tables
                else corrections.settings(name, dtypes)
            )

        seats = materialize_blocks(BlockPartitioner(seats).assign(seats), "class-rows")
        updated = repair.apply_entity_changes(
            seats,
            self._stored_each({*entity_tables, *corrections.facts}, get_changes),
            attributes,
        )
        return weights.filter_school_age(materialize_blocks(updated, "repaired"))

    def _stored_each(
        self, entity_names: Collection[str], build_table: Callable[[str], DataFrame]
    ) -> dict[str, DataFrame]:
        def materialize_entity(name: str) -> tuple[str, DataFrame]:
            return name, materialize(build_table(name), f"entity-{name}")

        return dict(
            run_concurrently(
                self.spark,
                *(partial(materialize_entity, name) for name in sorted(entity_names)),
            )
        )
