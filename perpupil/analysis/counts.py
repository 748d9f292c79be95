"""Statewide counts that cannot be derived by summing district-level results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from perpupil.functions.accounts import IS_PURCHASE
from perpupil.operators.groups import aggregate, attach

# Each theta sketch retains 2 ** 14 hashes. Counts are exact below that cardinality, with about 1% error above it.
HLL_PRECISION_BITS = 14

# A payee is frequent if it accounts for at least 1/N of a year's purchases.
FREQUENT_PAYEE_DENOMINATOR = 200


def estimate_distinct_people(class_file: DataFrame) -> DataFrame:
    """Count seats and estimate distinct students and teachers per school, district, year and overall.

    Distinct counts are not additive because people move between schools. The class file is scanned once to
    build per-school sketches, which are merged for the higher rollup levels.
    """
    rollup_keys = ["school_year", "district_id", "school_number"]
    id_columns = {"students": "student_id", "teachers": "teacher_id"}
    sketches = {
        name: f"theta_sketch_agg({id_column}, {HLL_PRECISION_BITS})"
        for name, id_column in id_columns.items()
    }
    counts = (
        aggregate(class_file, rollup_keys, seats="count(*)", **sketches)
        .rollup(*rollup_keys)
        .agg(
            expr(
                "array('school', 'district', 'state', 'all_years')[bit_count(grouping_id())] AS scope"
            ),
            expr("sum(seats) AS seats"),
            *(
                expr(
                    f"theta_sketch_estimate(theta_union_agg({name}, {HLL_PRECISION_BITS})) AS {name}"
                )
                for name in id_columns
            ),
        )
    )
    return counts.select("scope", *rollup_keys, "seats", *id_columns)


def find_frequent_payees(ledger: DataFrame) -> DataFrame:
    """Return the payees with a large share of a year's statewide purchases, with exact posting counts."""
    purchases = (
        ledger.filter(IS_PURCHASE)
        .selectExpr("fiscal_year", "upper(trim(name)) AS payee")
        .filter("payee != ''")
    )
    payee_counts = aggregate(purchases, ["fiscal_year", "payee"], postings="count(*)")
    with_totals = attach(payee_counts, ["fiscal_year"], all_postings="sum(postings)")
    return with_totals.filter(
        f"postings * {FREQUENT_PAYEE_DENOMINATOR} >= all_postings"
    ).drop("all_postings")
