"""Labels for student flags and codes, as used in the published database and dashboards."""

from __future__ import annotations

from perpupil.functions.text import recode

# Predicates on a class row for membership in each student group. Null is treated as false.
STUDENT_GROUPS = {
    "low_income": "low_income = 1",
    "special_ed": "special_ed = 'Y'",
    "ell": "ell_status = 'Y'",
    "homeless": "homeless >= 1",
}

# Maps the state's homelessness codes to the labels used in the database.
HOUSING_LABELS = {
    None: "Not Homeless",
    0: "Not homeless",
    1: "With another family member because of loss of housing or economic hardship",
    2: "In a motel or hotel",
    3: "In a shelter (emergency, transitional, or domestic violence)",
    4: "In a car, park, campground, or public place",
    5: "Somewhere without adequate facilities (running water, heat, electricity)",
}


def any_row_matches(condition: str) -> str:
    """Build an aggregate that checks whether any row in the group meets the condition; never null."""
    return f"bool_or(({condition}) IS TRUE)"


def _binary_label(condition: str, label: str) -> str:
    return f"IF({condition}, '{label}', 'Not {label}')"


def _nullable_binary_label(flag: str, label: str) -> str:
    return f"IF({flag} IS NULL, NULL, {_binary_label(f'{flag} = 1', label)})"


DEMOGRAPHIC_LABELS = {
    "ell_status": _binary_label(STUDENT_GROUPS["ell"], "ELL"),
    "special_ed": _binary_label(STUDENT_GROUPS["special_ed"], "Special Ed"),
    "low_income": _binary_label(STUDENT_GROUPS["low_income"], "Low Income"),
    "migrant": _nullable_binary_label("migrant", "Migrant"),
    "mobile": _nullable_binary_label("mobile", "Mobile"),
    "chronically_absent": _binary_label(
        "chronically_absent != 0", "Chronically Absent"
    ),
    "homeless": recode("homeless", HOUSING_LABELS),
    "homeless_yn": _binary_label("homeless != 0", "Homeless"),
    "title_i": "IF(title_i = 1, 1, 0)",
}
