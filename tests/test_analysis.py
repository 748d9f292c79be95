"""Tests for approximate aggregates and models, checked against exact results and held-out labels."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from perpupil.analysis import counts, peers, queries, spending, suggestions
from perpupil.plans.students import StudentPlan
from perpupil.sources import schemas
from perpupil.sources.inputs import Inputs
from perpupil.sql_definitions import with_definitions
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    collect_dicts,
    run_sql,
    collect_tuples,
)
from tests.tiny_state import make_ledger_posting


@pytest.fixture(scope="module")
def larger() -> str:
    return data_dir("sf0.01")


def test_distinct_people_counts_are_exact_at_low_cardinality(spark, rough):
    expected_sql = """
        SELECT ['school', 'district', 'state', 'all_years']
                   [1 + bit_count(grouping(school_year, district_id, school_number))] AS scope,
               school_year, district_id, school_number,
               count(*) AS seats, count(DISTINCT student_id) AS students, count(DISTINCT teacher_id) AS teachers
        FROM class_file GROUP BY ROLLUP (school_year, district_id, school_number)
    """
    assert_same_rows(
        collect_dicts(queries.distinct_people_counts(spark, rough)),
        run_sql(rough, expected_sql),
    )


def test_high_cardinality_counts_are_within_tolerance_and_ignore_duplicates(spark):
    seats = spark.range(150_000).selectExpr(
        "2020 AS school_year",
        "1L AS district_id",
        "string(id % 2) AS school_number",
        "id % 99999 AS student_id",
        "CAST(NULL AS BIGINT) AS teacher_id",
    )
    duplicated_seats = seats.union(seats).repartition(3)
    estimates, estimates_with_duplicates = (
        collect_tuples(
            counts.estimate_distinct_people(df), "scope", "students", "teachers"
        )
        for df in (seats, duplicated_seats)
    )
    assert estimates == estimates_with_duplicates
    for scope, students, teachers in estimates:
        assert (students, teachers) == (
            pytest.approx(75_000 if scope == "school" else 99_999, rel=0.03),
            0,
        )


def test_frequent_payee_threshold_is_half_a_percent(spark):
    names = [" café ", "CAFÉ", "", None, " ", *(f"payee {n}" for n in range(398))]
    ledger = [
        make_ledger_posting(n, 610, 1, name=name) for n, name in enumerate(names)
    ] + [make_ledger_posting(-1, 131, 1, name="CAFÉ")]
    assert collect_tuples(
        counts.find_frequent_payees(make_df(spark, schemas.LEDGER, ledger))
    ) == [(2020, "CAFÉ", 2)]


def test_percentile_rank_error_is_within_one_percent(spark):
    rng = random.Random(2)
    rows = [
        (1 if n > 2 else 2, 2020, n, rng.lognormvariate(9, 1)) for n in range(20_000)
    ]
    seats = make_df(
        spark,
        "district_id BIGINT, school_year INT, student_id BIGINT, total_expense_c DOUBLE",
        rows * 2,
    )
    estimates = collect_dicts(spending.estimate_spending_percentiles(seats))
    assert {row["district_id"] for row in estimates} == {1, 2, None}
    for row in estimates:
        values = sorted(
            2 * expense
            for district, *_, expense in rows
            if row["district_id"] in (district, None)
        )
        assert row["students"] == len(values)
        for name, quantile in spending.PERCENTILES.items():
            low = math.floor((quantile - 0.01) * len(values))
            high = math.ceil((quantile + 0.01) * len(values))
            assert values[low] <= row[name] <= values[high - 1]


def test_pools_are_allocated_fully_or_not_at_all(spark, sample):
    plan = StudentPlan(Inputs(spark, sample))
    (allocated_total,) = plan.allocate(amount="rate").selectExpr("sum(amount)").first()
    (allocatable_total,) = (
        plan.pools.filter("weight_total != 0").selectExpr("sum(money)").first()
    )
    assert allocated_total == pytest.approx(float(allocatable_total), rel=1e-12)


def _squared_error(points: np.ndarray, cluster_ids: np.ndarray) -> float:
    return sum(
        (
            (
                points[cluster_ids == cluster_id]
                - points[cluster_ids == cluster_id].mean(axis=0)
            )
            ** 2
        ).sum()
        for cluster_id in set(cluster_ids)
    )


def _k_means_error(points: np.ndarray, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < peers.NUM_PEER_GROUPS:
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                rng.choice(points, p=squared_distances / squared_distances.sum()),
            ]
        )
    for _ in range(100):
        cluster_ids = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [
                points[cluster_ids == cluster_id].mean(axis=0)
                for cluster_id in set(cluster_ids)
            ]
        )
    return _squared_error(points, cluster_ids)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_peer_group_squared_error_is_close_to_best_k_means_run(spark, size):
    schools = collect_dicts(queries.school_peer_groups(spark, data_dir(size)))
    cluster_ids = np.array([school.pop("peer_group") for school in schools])
    feature_exprs = ", ".join(
        f"count(DISTINCT student_id) FILTER ({predicate}) / count(DISTINCT student_id) AS {name}"
        for name, predicate in peers.SHARE_FEATURES.items()
    )
    expected_sql = f"""
        SELECT district_id, school_year, school_number, {feature_exprs}
        FROM class_file WHERE student_id IS NOT NULL GROUP BY ALL
    """
    assert_same_rows(schools, run_sql(data_dir(size), expected_sql))

    points = np.array(
        [[school[feature] for feature in peers.SHARE_FEATURES] for school in schools]
    )
    assert set(cluster_ids) == set(range(peers.NUM_PEER_GROUPS))
    assert _squared_error(points, cluster_ids) <= 1.15 * min(
        _k_means_error(points, seed) for seed in range(50)
    )


@pytest.mark.parametrize("distinct", [1, 6, 7])
def test_peer_groups_with_few_distinct_schools(spark, distinct):
    rows = [(0.1 * min(n, distinct - 1), 0.0, 0.0, 0.0) for n in range(60)]
    clustered_df = peers.assign_peer_groups(
        make_df(
            spark,
            ", ".join(f"{feature} DOUBLE" for feature in peers.SHARE_FEATURES),
            rows,
        )
    )
    assignments = set(collect_tuples(clustered_df, "low_income_share", "peer_group"))
    assert len(assignments) == distinct
    assert {group for _, group in assignments} == set(
        range(min(distinct, peers.NUM_PEER_GROUPS))
    )


def _compute_accuracies(
    predictions: list[dict], examples: list[dict], id_column: str
) -> tuple[float, float]:
    """Check that exactly the non-training rows were scored, then return model and majority-class baseline accuracy."""
    latest_year = max(row["fiscal_year"] for row in examples)
    training_labels = {
        row[id_column]: row["label"]
        for row in examples
        if row["label"] and row["fiscal_year"] < latest_year
    }
    assert sorted((row[id_column], row["label"]) for row in predictions) == sorted(
        (row[id_column], row["label"])
        for row in examples
        if row[id_column] not in training_labels
    )
    assert {row["suggested"] for row in predictions} <= set(training_labels.values())
    ((majority_label, _),) = Counter(training_labels.values()).most_common(1)
    labelled_rows = [row for row in predictions if row["label"]]
    return (
        np.mean([row["suggested"] == row["label"] for row in labelled_rows]),
        np.mean([majority_label == row["label"] for row in labelled_rows]),
    )


def test_category_suggestions_beat_majority_baseline_on_held_out_year(spark, larger):
    examples = run_sql(
        larger,
        with_definitions("SELECT *, subcode AS label FROM purchases_with_defaults"),
    )
    predictions = collect_dicts(queries.subcode_suggestion_model(spark, larger))
    accuracy, baseline = _compute_accuracies(predictions, examples, "ledger_id")
    assert accuracy >= baseline + 0.3
    assert all(0 <= row["confidence"] <= 1 for row in predictions)

    texts_by_id = {
        row["ledger_id"]: (
            (row["description"] or "").lower(),
            (row["name"] or "").lower(),
        )
        for row in examples
    }
    text_suggestion_pairs = {
        (texts_by_id[row["ledger_id"]], row["suggested"]) for row in predictions
    }
    assert len(text_suggestion_pairs) == len(dict(text_suggestion_pairs))


def test_pay_type_suggestions_have_low_error_rate_on_held_out_year(spark, larger):
    examples_sql = """
        SELECT line_id, fiscal_year, if(u_object::VARCHAR LIKE '2%', 'B', pay_type) AS label
        FROM payroll_clean LEFT JOIN state_chart ON sheet = 'pay_code' AND code = u_object
    """
    predictions = collect_dicts(queries.pay_type_model(spark, larger))
    accuracy, baseline = _compute_accuracies(
        predictions, run_sql(larger, with_definitions(examples_sql)), "line_id"
    )
    assert 1 - accuracy <= (1 - baseline) / 10


def test_suggestions_are_null_without_training_rows(spark, tmp_path):
    ledger = make_df(spark, schemas.LEDGER, [make_ledger_posting(1, 610, 1)])
    chart = make_df(spark, schemas.ACCOUNT_CHART, [])
    assert collect_tuples(
        suggestions.suggest_subcodes(ledger, chart, str(tmp_path / "model"))
    ) == [(1, None, None, 0)]
