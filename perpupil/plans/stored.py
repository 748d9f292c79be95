"""Expose the published outputs of upstream jobs as input to a downstream job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from perpupil.blocks import BlockPartitioner, materialize_blocks
from perpupil.classes.weights import CLASS_FLAGS, STUDENT_YEAR_KEY
from perpupil.operators.groups import BLOCK, derive_columns, lookup_join, union_by_name
from perpupil.plans import tables
from perpupil.plans.base import locked_cached_property
from perpupil.sources.inputs import Inputs
from perpupil.sources.results import Results, Table


@dataclass(eq=False)
class StoredPlan:
    """Drop-in replacement for upstream plans that reads their published tables instead of recomputing them."""

    inputs: Inputs
    results: Results

    @locked_cached_property
    def flagged(self) -> DataFrame:
        """Flagged pay lines published by the payroll job."""
        return self._read(tables.FLAGGED_PAYROLL)

    @property
    def cleaned(self) -> DataFrame:
        """Alias for ``flagged``, which is already cleaned."""
        return self.flagged

    @locked_cached_property
    def profile(self) -> DataFrame:
        """Teacher pay profiles published by the payroll job."""
        return self._read(tables.TEACHER_PAY_PROFILE)

    @locked_cached_property
    def final_payroll(self) -> DataFrame:
        """Final pay lines published by the class job."""
        return self._read(tables.FINAL_PAYROLL)

    @property
    def pay_lines(self) -> DataFrame:
        """Alias for ``final_payroll``, which needs no further processing."""
        return self.final_payroll

    @locked_cached_property
    def class_rows(self) -> DataFrame:
        """Class rows published by the class job."""
        return self._read(tables.CLASS_ROWS)

    @locked_cached_property
    def labels_by_run(self) -> list[DataFrame]:
        """Seat labels as one DataFrame per class job run, since a union of the runs would lose their bucketing."""
        selected_ids = set(self.inputs.district_ids)
        runs = self.results.current_files(tables.SEAT_LABELS)
        id_groups = [
            ids
            for _, _, run_district_ids in runs
            if (ids := selected_ids.intersection(run_district_ids))
        ][1:]
        return [
            self.results.read(tables.SEAT_LABELS, covering=ids)
            for ids in (selected_ids.difference(*id_groups), *id_groups)
        ]

    @locked_cached_property
    def blocks(self) -> BlockPartitioner:
        """The block partitioner shared by all seat-level tables."""
        return BlockPartitioner(self.class_rows)

    @locked_cached_property
    def labels_in_blocks(self) -> DataFrame:
        """Seat labels from the class job, co-partitioned with the seats by block."""
        block_lookup = (
            self.blocks.assign(self.class_rows).select("row_id", BLOCK).distinct()
        )
        label_dfs = (
            labels.join(block_lookup.hint("merge"), "row_id")
            for labels in self.labels_by_run
        )
        return materialize_blocks(union_by_name(*label_dfs), "labels")

    @locked_cached_property
    def seats(self) -> DataFrame:
        """Class rows with their pre-exclusion flags restored, for evaluating category rules."""
        return derive_columns(
            self.class_rows, **{flag: f"delivered_{flag}" for flag in CLASS_FLAGS}
        )

    @property
    def weight_sources(self) -> list[str]:
        """Columns needed to compute weights. Empty, because stored class rows are already weighted."""
        return []

    def with_weights(
        self, seats: DataFrame, student_attributes: DataFrame | None = None
    ) -> DataFrame:
        """Join the student-year attributes, if given. Stored class rows already include their weights."""
        return (
            seats
            if student_attributes is None
            else lookup_join(seats, student_attributes, STUDENT_YEAR_KEY)
        )

    def with_teacher_pay(self, weighted_df: DataFrame) -> DataFrame:
        """Return the input unchanged, because stored class rows already include teacher pay."""
        return weighted_df

    @locked_cached_property
    def matrix(self) -> DataFrame:
        """The spending matrix published by the expense job."""
        return self._read(tables.SPENDING_MATRIX)

    def _read(self, table: Table) -> DataFrame:
        return self.results.read(table, covering=self.inputs.district_ids)
