"""District-specific corrections, stored as data and applied at fixed points in the jobs.

Every district has special cases that do not belong in statewide rules. Each row of the optional table
``district_corrections`` applies at one ``point`` and assigns ``set_values`` to the district's rows
that match ``where_equal``. Values are stored as strings and may be null. All corrections at a point
are evaluated against the uncorrected row; if several set the same column, the highest ``row_no``
takes precedence.

Corrections that match by prefix, range or pattern belong in ``district_rules``, which is applied at the same
points, before the corrections. Anything else can be supplied as a hook: a DataFrame-to-DataFrame function
that runs last at its point.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from perpupil.errors import InputError
from perpupil.functions.accounts import ACCOUNT_CODES
from perpupil.functions.text import literal, string_array
from perpupil.operators.groups import (
    aggregate,
    derive_columns,
    lookup_join,
    collect_with_limit,
    union_by_name,
)
from perpupil.sources.district_rules import DistrictRules


class CorrectionPoint(NamedTuple):
    """The columns that corrections may set at a point, and the additional columns they may match on."""

    settable: set[str]
    testable: set[str]


_ACCOUNT_COLUMNS = set(ACCOUNT_CODES)
_DESCRIPTIVE_COLUMNS = {"fiscal_year", "name", "description"}
_POSTING_COLUMNS = {"ledger_id", "org2", "program2", "function2", "cat2"}
_CLASS_COLUMNS = {
    "class_id",
    "teacher_id",
    "school_number",
    "inex_class",
    "inex_viz_class",
    "t_scale",
    "clength_student",
    "clength_class",
    "start_student",
    "end_student",
    "core_code",
    "school_course_title",
    "subject",
    "subject2",
    "institutional_setting",
}
# Columns available on a seat after weighting and labelling.
_SEAT_REVIEW_COLUMNS = {
    "row_id",
    "school_year",
    "student_id",
    "grade_level",
    "school",
    "core_short_desc",
    "nstud_class",
    "no_stus",
    "wgt_wd",
    "wgt_std_c",
    "wgt",
    "wgt_attend",
    "school_type",
    "home_school",
    "home_school_name",
    "home_school_type",
    "at_home_school",
    "subject_of_class",
    "core_short_desc_of_class",
    "school_number_of_class",
    "school_name_of_class",
    "class_students",
    "class_tested",
    "class_proficient_share",
    "class_proficiency",
    "class_sgp",
    "grade_band",
    "schools_attended",
    "advanced_courses",
    "student_proficiency",
    "student_growth",
    "act_result",
    "ap_result",
}

# Correction points, in pipeline order.
CORRECTION_POINTS = {
    "match": CorrectionPoint({"teacher_id"}, {"fiscal_year", "employee_id", "name"}),
    "payroll_account": CorrectionPoint(
        _ACCOUNT_COLUMNS, _DESCRIPTIVE_COLUMNS | {"employee_id"}
    ),
    "pay_type": CorrectionPoint(
        {"pay_type"},
        _ACCOUNT_COLUMNS | _DESCRIPTIVE_COLUMNS | {"employee_id", "teacher_id"},
    ),
    "class": CorrectionPoint(
        _CLASS_COLUMNS, {"row_id", "school_year", "student_id", "grade_level"}
    ),
    "class_review": CorrectionPoint(
        {"inex_class", "inex_viz_class"}, _CLASS_COLUMNS | _SEAT_REVIEW_COLUMNS
    ),
    "ledger_account": CorrectionPoint(
        _ACCOUNT_COLUMNS, _DESCRIPTIVE_COLUMNS | _POSTING_COLUMNS
    ),
    "default_category": CorrectionPoint(
        {"subcode"}, _ACCOUNT_COLUMNS | _DESCRIPTIVE_COLUMNS | _POSTING_COLUMNS
    ),
    "local_category": CorrectionPoint(
        {"subcode"}, _ACCOUNT_COLUMNS | _DESCRIPTIVE_COLUMNS | _POSTING_COLUMNS
    ),
    "final_category": CorrectionPoint(
        {"subcode"}, _ACCOUNT_COLUMNS | _DESCRIPTIVE_COLUMNS | _POSTING_COLUMNS
    ),
    "category_label": CorrectionPoint(
        {"expense_category", "pc", "pc_name", "flag_alloc_ex"},
        {"fiscal_year", "subcode"},
    ),
    "pool": CorrectionPoint({"u_location", "subcode"}, {"fiscal_year"}),
    "reporting_category": CorrectionPoint(
        {"tc_name", "course_subject"}, {"school_year", "subcode"}
    ),
}

MAX_SHAPES = 1_000

Hook = Callable[[DataFrame], DataFrame]


class Corrections:
    """Applies a corrections table. Rows pass through unchanged if there is no table or it has no entries for a point.

    Corrections that match on the same columns are applied in a single equi-join, however many there are.
    Only the distinct combinations of column names are collected to the driver, and they are validated eagerly.
    """

    def __init__(
        self,
        table: DataFrame | None = None,
        hooks: Mapping[str, Hook] | None = None,
        rules: DataFrame | None = None,
    ) -> None:
        self._hooks = hooks or {}
        self._rules = DistrictRules(rules)
        for column_usage in self._rules.uses():
            _validate_correction_columns(*column_usage)
        if unknown_points := self._hooks.keys() - CORRECTION_POINTS.keys():
            raise InputError(
                f"Unknown correction points: {', '.join(sorted(unknown_points))}"
            )
        # Maps point -> match columns -> target columns set by the corrections that match on those columns.
        self._shapes: dict[str, dict[tuple[str, ...], set[str]]] = {}
        if table is None:
            return
        self._table = derive_columns(
            table,
            tested=f"coalesce(array_sort(map_keys(where_equal)), {string_array([])})",
        )
        shapes_df = self._table.selectExpr(
            "point", "tested", "explode(map_keys(set_values)) AS target"
        ).distinct()
        for point, match_cols, target in collect_with_limit(
            shapes_df, MAX_SHAPES, "kinds of corrections"
        ):
            _validate_correction_columns(point, match_cols, [target])
            self._shapes.setdefault(point, {}).setdefault(tuple(match_cols), set()).add(
                target
            )

    def __contains__(self, point: str) -> bool:
        return point in self._rules or point in self._shapes or point in self._hooks

    def within_reach(self, point: str, df: DataFrame) -> DataFrame:
        """Return the rows that could be corrected at a point, treating match columns not yet in ``df`` as wildcards."""
        if point in self._rules or point in self._hooks:
            return df
        dtypes, candidate_dfs = dict(df.dtypes), []
        for match_cols in self._shapes.get(point, ()):
            join_keys = [column for column in match_cols if column in dtypes]
            keyed_df = self._keyed(
                point, match_cols, {column: dtypes[column] for column in join_keys}
            )
            candidate_dfs.append(
                lookup_join(
                    df,
                    keyed_df.select("district_id", *join_keys),
                    ["district_id", *join_keys],
                    "left_semi",
                )
            )
        return union_by_name(df.limit(0), *candidate_dfs).distinct()

    def apply(self, point: str, df: DataFrame, note: str | None = None) -> DataFrame:
        """Apply a point's rules, corrections and hook. Rules and corrections preserve the row count and schema.

        If ``note`` is given, a column of that name is added with the ``row_no`` of the applied rule, if any.
        """
        if point in self._rules:
            df = self._rules.apply(point, df, note)
        elif note:
            df = derive_columns(df, **{note: "bigint(NULL)"})
        if point in self._shapes:
            df = self._apply_table(point, df)
        return self._hooks[point](df) if point in self._hooks else df

    def _apply_table(self, point: str, df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        candidate_cols = defaultdict(list)
        for index, (match_cols, targets) in enumerate(self._shapes[point].items()):
            aliases = {target: f"_proposal_{index}_{target}" for target in targets}
            df = lookup_join(
                df,
                self._proposed(point, match_cols, aliases, dtypes),
                ["district_id", *match_cols],
            )
            for target, alias in aliases.items():
                candidate_cols[target].append(alias)
        latest_exprs = {
            target: f"array_max(array({', '.join(aliases)}))"
            for target, aliases in candidate_cols.items()
        }
        corrected_exprs = {
            target: f"IF({latest} IS NULL, {target}, {latest}.value)"
            for target, latest in latest_exprs.items()
        }
        return derive_columns(df, **corrected_exprs).select(*dtypes)

    def _proposed(
        self,
        point: str,
        match_cols: tuple[str, ...],
        aliases: dict[str, str],
        dtypes: dict[str, str],
    ) -> DataFrame:
        """Return the latest correction (by ``row_no``) for each target column, per district and match key."""
        keyed_df = self._keyed(
            point, match_cols, {column: dtypes[column] for column in match_cols}
        )
        latest_exprs = {
            alias: f"max(struct(row_no, CAST(set_values['{target}'] AS {dtypes[target]}) AS value)) "
            f"FILTER (WHERE map_contains_key(set_values, '{target}'))"
            for target, alias in aliases.items()
        }
        return aggregate(keyed_df, ["district_id", *match_cols], **latest_exprs)

    def _keyed(
        self, point: str, match_cols: tuple[str, ...], dtypes: dict[str, str]
    ) -> DataFrame:
        """Return the corrections that match on ``match_cols``, with the keys in ``dtypes`` extracted as typed columns."""
        point_df = self._table.filter(
            f"point = {literal(point)} AND tested = {string_array(match_cols)}"
        )
        return derive_columns(
            point_df,
            **{
                column: f"CAST(where_equal['{column}'] AS {dtype})"
                for column, dtype in dtypes.items()
            },
        )


def _validate_correction_columns(
    point: str, match_cols: Iterable[str], targets: Iterable[str]
) -> None:
    if point not in CORRECTION_POINTS:
        raise InputError(f"A correction cannot be made at the point {point!r}.")
    settable, testable = CORRECTION_POINTS[point]
    for action, invalid_cols in {
        "set": set(targets) - settable,
        "test": set(match_cols) - settable - testable,
    }.items():
        if invalid_cols:
            raise InputError(
                f"A correction cannot {action} {', '.join(sorted(invalid_cols))} at the point {point!r}."
            )
