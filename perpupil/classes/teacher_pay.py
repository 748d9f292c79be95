"""Apply teacher exclusions and allocate the remaining instructional pay to students."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from perpupil.functions.accounts import ACCOUNT_CODES
from perpupil.functions.money import ZERO_MONEY, as_money
from perpupil.operators.groups import (
    aggregate,
    derive_columns,
    left_join,
    flag_membership,
)
from perpupil.payroll.cleaning import EMPLOYEE_YEAR_KEY
from perpupil.payroll.matching import TEACHER_YEAR_KEY, build_teacher_roster
from perpupil.payroll.pay import PAID_TEACHER_YEAR_KEY

FIRST_EXCLUSION_YEAR = 2014

# Maps each seat-level allocation column to its (pay column, weight column).
PAY_SHARES = {
    "a_wgta": ("total_instcomp", "wgt"),
    "a_wgtc": ("total_instcomp", "wgt_std_c"),
    "b_wgtc": ("inst_benefits", "wgt_std_c"),
    "w_wgtc": ("inst_pay", "wgt_std_c"),
}


def exclude_teachers(profile: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Flag listed teacher-years as ``excluded``, zero their instructional pay and make benefits non-instructional."""
    excluded_keys = _join_exclusions(
        profile.select(*TEACHER_YEAR_KEY), exclusions, "left_semi"
    )
    return derive_columns(
        flag_membership(profile, excluded_keys, TEACHER_YEAR_KEY, "excluded"),
        noninst_benefits=f"IF(excluded, {as_money('inst_benefits + noninst_benefits')}, noninst_benefits)",
        **{
            pay_col: f"IF(excluded, {ZERO_MONEY}, {pay_col})"
            for pay_col in ("inst_pay", "inst_benefits", "total_instcomp")
        },
    )


def with_teaching_loads(teacher_pay: DataFrame, seats: DataFrame) -> DataFrame:
    """Add the total weights of each teacher-year's pay-eligible seats."""
    sum_exprs = {
        f"total_{weight_col}": f"sum({weight_col})"
        for _, weight_col in PAY_SHARES.values()
    }
    return teacher_pay.join(
        aggregate(seats.filter("inex_class = 1"), TEACHER_YEAR_KEY, **sum_exprs),
        TEACHER_YEAR_KEY,
        "left",
    )


def allocate_teacher_pay(seats: DataFrame, teaching_loads: DataFrame) -> DataFrame:
    """Join teacher attributes to each weighted seat and allocate the teacher's pay by weight.

    Classes of excluded teachers become ineligible for pay. A share is null if nothing can be allocated.
    """
    joined = derive_columns(
        left_join(seats, teaching_loads, TEACHER_YEAR_KEY),
        inex_class="IF(excluded, 0, inex_class)",
    )
    share_exprs = {
        share_col: f"IF(inex_class = 1, double({pay_col}) * try_divide({weight_col}, total_{weight_col}), NULL)"
        for share_col, (pay_col, weight_col) in PAY_SHARES.items()
    }
    return derive_columns(joined, **share_exprs).drop(
        "excluded", *(f"total_{weight_col}" for _, weight_col in PAY_SHARES.values())
    )


def hide_unpaid_classes(paid_seats: DataFrame) -> DataFrame:
    """Hide classes without a paid, named teacher from dashboards, where they would appear to have zero cost."""
    is_visible = "inex_class != 0 AND total_instcomp != 0 AND teacher_name != ''"
    return derive_columns(
        paid_seats, inex_viz_class=f"IF({is_visible}, inex_viz_class, 0)"
    )


def get_teachers_with_classes(seats: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the teacher-years that are not excluded and have at least one pay-eligible seat."""
    return _join_exclusions(build_teacher_roster(seats), exclusions, "left_anti")


def finalize_payroll(
    flagged_payroll: DataFrame, teachers_with_classes: DataFrame
) -> DataFrame:
    """Build the payroll for the expense stage, keeping the instructional flag only for ``teachers_with_classes``.

    All other pay is then categorised like any other expense, so none is lost between stages.
    """
    teacher_flags = teachers_with_classes.selectExpr(
        "district_id", "school_year AS fiscal_year", "teacher_id", "true AS teaching"
    )
    joined = flagged_payroll.join(teacher_flags, PAID_TEACHER_YEAR_KEY, "left")
    return joined.selectExpr(
        "line_id",
        *EMPLOYEE_YEAR_KEY,
        "teacher_id",
        "name",
        "description",
        *ACCOUNT_CODES,
        "amount AS total",
        "IF(teaching, incourse, 0) AS incourse",
    )


def _join_exclusions(
    teacher_years: DataFrame, exclusions: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join to the exclusion list, whose free-text ``years_text`` lists years or contains "all"."""
    entries = exclusions.selectExpr(
        "district_id AS listed_in", "teacher_id AS listed", "upper(years_text) AS years"
    )
    join_condition = expr(f"""
        district_id = listed_in AND teacher_id = listed AND school_year >= {FIRST_EXCLUSION_YEAR}
        AND (contains(years, 'ALL') OR contains(years, CAST(school_year AS STRING)))
    """)
    return teacher_years.join(entries.distinct(), join_condition, how)
