"""Prepare student test results for publication."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame

from perpupil.classes.weights import STUDENT_YEAR_KEY
from perpupil.functions.assessments import (
    INSUFFICIENT_DATA,
    PROFICIENCY_LEVELS,
    NO_SCORE,
    SUBJECT_TESTS,
    growth_score,
    round_level,
)
from perpupil.functions.text import recode
from perpupil.operators.fill import fill_gaps
from perpupil.operators.groups import derive_columns


def _per_test_columns(template: str) -> list[str]:
    return [template.format(test) for test in SUBJECT_TESTS]


LEVEL_COLUMNS = _per_test_columns("{}prof")
LABEL_COLUMNS = _per_test_columns("{}prof_l")
MEAN_COLUMNS = _per_test_columns("mean_{}")
SUFFICIENCY_FLAGS = _per_test_columns("{}is_suff")
SCORE_COLUMNS = [*_per_test_columns("{}score"), *_per_test_columns("{}sgp"), "sgp_mean"]
RESULT_COLUMNS = [*LEVEL_COLUMNS, *LABEL_COLUMNS, *SCORE_COLUMNS, "sgp"]


def label_test_results(seats: DataFrame) -> DataFrame:
    """Label proficiency levels, select the subject's growth score ``sgp`` and suppress class means with too little data."""
    level_exprs = {level: round_level(level) for level in LEVEL_COLUMNS}
    label_exprs = {
        f"{level}_l": recode(rounded, {**PROFICIENCY_LEVELS, None: NO_SCORE})
        for level, rounded in level_exprs.items()
    }
    mean_exprs = {
        mean: f"IF(lab_{mean} != '{INSUFFICIENT_DATA}', {mean}, NULL)"
        for mean in MEAN_COLUMNS
    }
    return derive_columns(
        seats, **level_exprs, **label_exprs, **mean_exprs, sgp=growth_score()
    )


def propagate_test_results(labelled: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fill test results across all rows of a student-year; the source has them only on the tested subject's rows.

    Returns the row IDs, the result columns and the columns in ``keep``.
    """
    results = labelled.select("row_id", *STUDENT_YEAR_KEY, *RESULT_COLUMNS, *keep)
    return fill_gaps(results, STUDENT_YEAR_KEY, RESULT_COLUMNS, order="row_id")


def find_levels_with_insufficient_data(seats: DataFrame) -> DataFrame:
    """Return rows that have a proficiency level even though the test's flag in ``SUFFICIENCY_FLAGS`` is 0."""
    flag_level_pairs = list(zip(SUFFICIENCY_FLAGS, LEVEL_COLUMNS))
    inconsistent = seats.filter(
        " OR ".join(
            f"({flag} = 0 AND {level} IS NOT NULL)" for flag, level in flag_level_pairs
        )
    )
    return inconsistent.select(
        "row_id",
        "district_id",
        "school_year",
        "school_type",
        *chain.from_iterable(flag_level_pairs),
    )
