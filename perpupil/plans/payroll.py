"""Execution plan for the payroll stage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from perpupil.classes.weights import filter_school_age
from perpupil.operators.groups import (
    derive_columns,
    lookup_join,
    flag_membership,
    union_by_name,
)
from perpupil.payroll import cleaning, identities, matching, pay
from perpupil.plans.base import Plan, locked_cached_property
from perpupil.scratch import materialize
from perpupil.session import run_concurrently


class PayrollPlan(Plan):
    """Transforms raw payroll into ``flagged`` pay lines and a pay ``profile`` for each teacher."""

    @locked_cached_property
    def delivered(self) -> DataFrame:
        """Raw pay lines, with ``licence_id`` set to null when ``use_licence_ids`` is disabled."""
        payroll = self.inputs["payroll"]
        return (
            payroll
            if self.options.use_licence_ids
            else derive_columns(payroll, licence_id="CAST(NULL AS BIGINT)")
        )

    @locked_cached_property
    def merged(self) -> DataFrame:
        """Pay lines aggregated to account level, before employee names are joined."""
        return materialize(
            cleaning.merge_lines(self.delivered).drop("account_no"), "merged"
        )

    @locked_cached_property
    def cleaned(self) -> DataFrame:
        """Merged pay lines with names and account corrections, for steps that do not need teacher matching."""
        merged, staff = run_concurrently(
            self.spark, lambda: self.merged, lambda: self.staff
        )
        return self.correct(
            "payroll_account",
            lookup_join(merged, staff, [*cleaning.EMPLOYEE_YEAR_KEY, "licence_id"]),
        )

    @locked_cached_property
    def staff(self) -> DataFrame:
        """Employee-years that teachers are matched against."""
        return materialize(cleaning.build_staff_list(self.delivered), "staff")

    @locked_cached_property
    def roster(self) -> DataFrame:
        """Teacher-years to match, including those assigned a class only by a correction."""
        class_df = self.inputs["class_file"]
        if "class" in self.inputs.corrections:
            class_df = union_by_name(
                class_df, self.correct("class", filter_school_age(class_df))
            )
        return materialize(matching.build_teacher_roster(class_df), "roster")

    @locked_cached_property
    def hits(self) -> DataFrame:
        """Payroll names that match each teacher, flagged ``known`` if payroll already has the teacher's licence id."""
        roster, staff = run_concurrently(
            self.spark, lambda: self.roster, lambda: self.staff
        )
        hits = matching.find_name_hits(roster, self.inputs["licences"], staff)
        return materialize(
            flag_membership(
                hits,
                matching.get_teachers_with_payroll_ids(staff),
                matching.TEACHER,
                "known",
            ),
            "hits",
        )

    @locked_cached_property
    def matches(self) -> DataFrame:
        """All teacher-to-employee name matches, before licence ids and corrections are applied."""
        return matching.expand_hits_to_employees(self.hits, self.staff)

    @locked_cached_property
    def duplicates(self) -> DataFrame:
        """Ambiguous name matches that remain after corrections."""
        matches = self.correct(
            "match",
            derive_columns(
                self.matches, fiscal_year="school_year", name="payroll_name"
            ),
        )
        return identities.find_duplicate_matches(
            matches.filter("teacher_id IS NOT NULL")
        )

    @locked_cached_property
    def links(self) -> DataFrame:
        """Deduplicated candidate links between employees and teachers, by name or licence id."""
        return matching.deduplicate_links(
            self._proposals(self.hits.filter("NOT known"))
        )

    @locked_cached_property
    def flagged(self) -> DataFrame:
        """Pay lines with their matched teacher, pay type and ``incourse`` flag."""
        hits, merged = run_concurrently(
            self.spark, lambda: self.hits, lambda: self.merged
        )
        candidates = self._proposals(
            matching.select_best_hit_per_name(hits.filter("NOT known"))
        )
        lines = self.correct(
            "payroll_account",
            matching.identify_employees(merged, candidates, self.roster),
        )
        lines = self.correct(
            "pay_type", pay.classify_teacher_lines(lines, self.inputs["account_chart"])
        )
        lines = (
            pay.reclassify_benefits(lines)
            if self.options.reclassify_benefits
            else pay.flag_instructional(lines)
        )
        return materialize(lines.select(*pay.FLAGGED_COLUMNS), "flagged")

    @locked_cached_property
    def profile(self) -> DataFrame:
        """Annual pay and licence attributes for each teacher on the roster."""
        return pay.build_pay_profile(self.flagged, self.roster, self.inputs["licences"])

    @locked_cached_property
    def crosswalk(self) -> DataFrame:
        """Crosswalk between licence ids and employee numbers."""
        return identities.build_id_crosswalk(
            self.links, self.staff, self.roster, self.inputs["licences"]
        )

    @locked_cached_property
    def unmatched(self) -> DataFrame:
        """Teachers with no match in payroll."""
        staff, corrected_dfs = self._corrected
        matched_df = matching.get_name_matched_teachers(
            staff, self.hits.filter("NOT known")
        )
        return identities.find_unmatched_teachers(
            union_by_name(matched_df, *corrected_dfs), self.roster, self.staff
        )

    @locked_cached_property
    def manual_candidates(self) -> DataFrame:
        """The unlinked employees with the most similar names, for each unmatched teacher."""
        candidates = self._proposals(
            matching.select_best_hit_per_name(self.hits.filter("NOT known"))
        )
        return identities.find_match_candidates(
            self.unmatched, candidates, self.inputs["licences"]
        )

    def _proposals(self, hits: DataFrame) -> DataFrame:
        """Return candidate teachers from ``hits``, but from all hits for employees a correction may affect."""
        staff, corrected_dfs = self._corrected
        return union_by_name(matching.propose_teachers(staff, hits), *corrected_dfs)

    @locked_cached_property
    def _corrected(self) -> tuple[DataFrame, list[DataFrame]]:
        """Staff that no match correction can affect, and the corrected candidates for the remaining staff, if any.

        Removing a wrong match must leave the correct one, so all same-name candidates are expanded, but only
        for the affected staff.
        """
        if "match" not in self.inputs.corrections:
            return self.staff, []
        affected_df = materialize(
            self.inputs.corrections.within_reach("match", self.staff), "corrected-staff"
        )
        candidates = self.correct(
            "match",
            matching.propose_teachers(affected_df, self.hits.filter("NOT known")),
        )
        return lookup_join(
            self.staff, affected_df, cleaning.EMPLOYEE_YEAR_KEY, "left_anti"
        ), [materialize(candidates, "proposals")]
