"""Reconciliation checks and data quality reports for classes and allocated teacher pay."""

from __future__ import annotations

from pyspark.sql import DataFrame

from perpupil.classes.labels import (
    select_home_schools,
    schools_attended,
    with_school_type,
)
from perpupil.classes.weights import SCHOOL_YEAR_KEY
from perpupil.functions.money import ZERO_MONEY, amounts_reconcile, money_sum_or_zero
from perpupil.operators.groups import (
    aggregate,
    attach,
    derive_columns,
    flag_membership,
    union_by_name,
)
from perpupil.payroll.pay import PAID_TEACHER_YEAR_KEY
from perpupil.scratch import materialize
from perpupil.sources.mappings import sites

OUTLIER_IQR_MULTIPLIER = 1.5


def reconcile_pay_after_exclusions(
    flagged_payroll: DataFrame, teacher_pay: DataFrame
) -> DataFrame:
    """Reconcile flagged payroll against the pay profile per district and payroll year, after exclusions."""
    profile = teacher_pay.withColumnRenamed("school_year", "fiscal_year")
    pay_lines = flag_membership(
        flagged_payroll, profile.filter("excluded"), PAID_TEACHER_YEAR_KEY, "excluded"
    )
    year_key = ["district_id", "fiscal_year"]
    payroll_totals = aggregate(
        pay_lines,
        year_key,
        excluded_total=money_sum_or_zero("amount", "incourse = 1 AND excluded"),
        incourse_total=money_sum_or_zero("amount", "incourse = 1 AND NOT excluded"),
    )
    comparison = payroll_totals.join(
        aggregate(profile, year_key, profile_total=money_sum_or_zero("total_instcomp")),
        year_key,
        "left",
    )
    comparison = derive_columns(
        comparison, profile_total=f"coalesce(profile_total, {ZERO_MONEY})"
    )
    return derive_columns(comparison, passed="incourse_total = profile_total")


def reconcile_allocated_pay(
    final_payroll: DataFrame, paid_seats: DataFrame
) -> DataFrame:
    """Reconcile the pay allocated to seats against the instructional payroll per district and payroll year.

    Any difference is the pay of teachers whose seats all have zero weight.
    """
    year_key = ["district_id", "fiscal_year"]
    payroll_totals = aggregate(
        final_payroll,
        year_key,
        incourse_total=money_sum_or_zero("total", "incourse = 1"),
    )
    allocated_totals = aggregate(
        paid_seats.withColumnRenamed("school_year", "fiscal_year"),
        year_key,
        allocated="sum(a_wgtc)",
    )
    allocated_totals = materialize(allocated_totals, "shared-pay")
    comparison = derive_columns(
        payroll_totals.join(allocated_totals, year_key, "left"),
        allocated="coalesce(allocated, 0D)",
    )
    return derive_columns(
        comparison, passed=amounts_reconcile("incourse_total", "allocated")
    )


def find_duplicate_seats(class_file: DataFrame) -> DataFrame:
    """Return seats that are duplicated in the class file. Every duplicate row is allocated a share of costs."""
    seat_counts = aggregate(
        class_file,
        [*SCHOOL_YEAR_KEY, "student_id", "class_id"],
        copies="count(*)",
        first_row_id="min(row_id)",
        last_row_id="max(row_id)",
    )
    return seat_counts.filter("copies > 1")


def unmapped_schools(seats: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return schools that have no level in the location crosswalk."""
    location_key = ["district_id", "location_code"]
    schools = aggregate(
        seats.withColumnRenamed("school_number", "location_code"),
        location_key,
        source_rows="count(*)",
    )
    unmapped = schools.join(
        sites(crosswalk, "location_code").filter("site_level IS NOT NULL"),
        location_key,
        "left_anti",
    )
    return unmapped.selectExpr(
        "district_id", "'class' AS source", "location_code", "source_rows"
    )


def find_unmapped_home_schools(seats: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count seats and students at schools with no level, by school number, name and ``role`` ('home' or 'class')."""
    seat_counts = schools_attended(seats)
    unmapped_home_schools = select_home_schools(seat_counts, crosswalk).filter(
        "home_school_type IS NULL"
    )
    unmapped_class_schools = with_school_type(seat_counts, crosswalk).filter(
        "school_type IS NULL"
    )
    return aggregate(
        union_by_name(
            derive_columns(
                unmapped_home_schools,
                role="'home'",
                school_number="home_school",
                school_name="home_school_name",
            ),
            derive_columns(
                unmapped_class_schools, role="'class'", school_name="school"
            ),
        ),
        ["district_id", "role", "school_number", "school_name"],
        seats="sum(seats)",
        students="count(DISTINCT student_id)",
    )


def find_class_size_outliers(seats: DataFrame) -> DataFrame:
    """Return pay-eligible classes whose size is outside the IQR fences for their district, year and subject.

    The quartiles are exact. They are computed from counts per class size, which has low cardinality.
    """
    class_year_key = ["district_id", "school_year", "class_id"]
    eligible_seats = seats.filter("inex_class = 1")
    class_sizes = aggregate(
        eligible_seats, class_year_key, students="count(DISTINCT student_id)"
    )
    subject_first_rows = aggregate(
        eligible_seats, [*class_year_key, "subject"], first_row="min(row_id)"
    )
    class_subjects = aggregate(
        subject_first_rows, class_year_key, subject="min_by(subject, first_row)"
    )
    classes = materialize(
        class_subjects.join(class_sizes, class_year_key), "class-sizes"
    )
    with_quartiles = attach(
        classes,
        ["district_id", "school_year", "subject"],
        quartiles="percentile(students, array(0.25, 0.75))",
    )
    flagged_classes = derive_columns(
        derive_columns(with_quartiles, q1="quartiles[0]", q3="quartiles[1]"),
        side=f"""CASE
            WHEN students < q1 - {OUTLIER_IQR_MULTIPLIER} * (q3 - q1) THEN 'small'
            WHEN students > q3 + {OUTLIER_IQR_MULTIPLIER} * (q3 - q1) THEN 'large'
        END""",
    )
    return flagged_classes.filter("side IS NOT NULL").drop("quartiles")
