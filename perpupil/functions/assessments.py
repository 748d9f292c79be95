"""SQL expressions for state assessment results."""

from __future__ import annotations

from collections.abc import Mapping

# Maps each test's column prefix to its class subject.
SUBJECT_TESTS = {"l": "Language Arts", "m": "Mathematics", "s": "Science"}

NO_SCORE = "No Score"
INSUFFICIENT_DATA = "Insufficient Data"

# Proficiency level labels used in the database.
PROFICIENCY_LEVELS = {
    1: "Below Proficient",
    2: "Approaching Proficient",
    3: "Proficient",
    4: "Highly Proficient",
}
PROFICIENT_LEVEL = 3


def round_level(level: str) -> str:
    """Round a level half to even. The source data has the mean level for students who took a test twice."""
    return f"rint({level})"


def valid_level(level: str) -> str:
    """Return the rounded level, or null if it is outside the proficiency scale."""
    return f"IF({round_level(level)} BETWEEN {min(PROFICIENCY_LEVELS)} AND {max(PROFICIENCY_LEVELS)}, {round_level(level)}, NULL)"


def select_by_subject(
    results_by_test: Mapping[str, str],
    otherwise: str = "NULL",
    subject: str = "subject",
) -> str:
    """Select the result of the test that matches ``subject``, which defaults to the row's subject column."""
    cases = " ".join(
        f"WHEN '{SUBJECT_TESTS[test]}' THEN {result}"
        for test, result in results_by_test.items()
    )
    return f"CASE {subject} {cases} ELSE {otherwise} END"


def growth_score(subject: str = "subject") -> str:
    """Return the subject's growth score. Untested subjects use the mean growth only if all per-test scores are null."""
    growth_columns = {test: f"{test}sgp" for test in SUBJECT_TESTS}
    fallback = f"IF(coalesce({', '.join(growth_columns.values())}) IS NULL, bround(sgp_mean, 2), NULL)"
    return select_by_subject(growth_columns, fallback, subject)
