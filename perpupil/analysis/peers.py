"""Cluster schools by student demographics so that spending can be compared among peers."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from perpupil.classes.weights import SCHOOL_YEAR_KEY
from perpupil.functions.demographics import STUDENT_GROUPS, any_row_matches
from perpupil.operators.groups import aggregate, derive_columns
from perpupil.scratch import materialize
from perpupil.session import run_concurrently

NUM_PEER_GROUPS = 6
KMEANS_RESTARTS = 10

# Clustering features: the share of a school's students who match each predicate.
SHARE_FEATURES = {
    "low_income_share": STUDENT_GROUPS["low_income"],
    "special_ed_share": STUDENT_GROUPS["special_ed"],
    "ell_share": STUDENT_GROUPS["ell"],
    "secondary_share": "grade_level >= 7",
}


def build_school_profiles(class_file: DataFrame) -> DataFrame:
    """Compute the share of distinct students matching each feature predicate, per school and year."""
    flag_exprs = {
        feature: any_row_matches(predicate)
        for feature, predicate in SHARE_FEATURES.items()
    }
    students = aggregate(
        class_file.filter("student_id IS NOT NULL"),
        [*SCHOOL_YEAR_KEY, "student_id"],
        **flag_exprs,
    )
    return aggregate(
        students,
        SCHOOL_YEAR_KEY,
        **{feature: f"avg(int({feature}))" for feature in SHARE_FEATURES},
    )


def assign_peer_groups(
    profiles: DataFrame, groups: int = NUM_PEER_GROUPS, restarts: int = KMEANS_RESTARTS
) -> DataFrame:
    """Add ``peer_group`` using k-means, keeping the lowest-cost of several restarts to avoid poor local optima."""
    points = materialize(profiles, "profiles").withColumn(
        "features", array_to_vector(array(*SHARE_FEATURES))
    )
    distinct_points = points.select(*SHARE_FEATURES).distinct().limit(groups + 1)
    if distinct_points.count() <= groups:
        assignments = derive_columns(
            distinct_points,
            peer_group=f"row_number() OVER (ORDER BY {', '.join(SHARE_FEATURES)}) - 1",
        )
        return points.join(assignments, list(SHARE_FEATURES)).select(
            *profiles.columns, "peer_group"
        )
    fits = run_concurrently(
        points.sparkSession,
        *(partial(_fit_kmeans, points, groups, seed) for seed in range(restarts)),
    )
    *_, best_model = min(fits)
    return best_model.transform(points).select(*profiles.columns, "peer_group")


def _fit_kmeans(
    points: DataFrame, groups: int, seed: int
) -> tuple[float, int, KMeansModel]:
    model = KMeans(
        k=groups, seed=seed, maxIter=50, tol=1e-3, predictionCol="peer_group"
    ).fit(points)
    return model.summary.trainingCost, seed, model
