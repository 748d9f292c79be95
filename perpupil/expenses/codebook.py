"""Account codes and expense categories referenced by the statewide categorisation rules.

When a code matches several entries in a mapping, the first match takes precedence.
"""

from __future__ import annotations


def _inclusive_range(first: int, last: int) -> range:
    return range(first, last + 1)


# Category subcodes referenced by name in the rules.
ADMIN_PAY = "A08"
ADMIN_PURCHASES = "A09"
EXECUTIVES = "A99"
STUDENT_SUPPORT = "B99"
CAPITAL_OUTLAY = "D50"
DEBT_INTEREST = "D99"
ACTIVITIES = "E18"
GENERAL_INSTRUCTION = "F99"
SUPPLIES = "L99"
MINOR_CAPITAL = "M99"
MEALS = "N01"
OTHER_FOOD = "N99"
DISTRICT_MAINTENANCE = "O05"
MAINTENANCE = "O99"
TEACHER_PAY = "P99"
SCHOOL_OFFICE = "Q99"
TRANSPORT = "T01"
SPECIAL_ED_TRANSPORT = "T11"
SPECIAL_ED = "U01"
OUTSIDE_SCHOOL_AGE = "X99"
DEPRECIATION = "Y99"
DISTRICT_SPECIFIC = "Z01"
MISCELLANEOUS = "Z99"

SPECIAL_ED_CATEGORIES = ["U01", "U03", "U04", "U22"]
PRESCHOOL_CATEGORIES = ["G14", "U02", "U12", "U15", "U23"]

# Fund and object codes that need special handling.
ACTIVITIES_FUND = 21
DEBT_FUND = 31
OUTSIDE_SCHOOL_AGE_FUNDS = [23, 26]
EXECUTIVE_OBJECTS = [111, 112, 114]
PRINCIPAL_OBJECTS = [121, 122]
SUPPLY_OBJECTS = [600, 610, 640, 641, 642, 644, 650, 670, 734, 736]
INTEREST_OBJECT = 830

# Object and function code prefixes that need special handling.
PROPERTY_SERVICES_OBJECT = 4
TEACHING_FUNCTIONS = [1, 22]
STUDENT_SUPPORT_FUNCTION = 21
TRANSPORT_FUNCTION = 27
FOOD_FUNCTION = 31
COMMUNITY_FUNCTION = 33

# Inclusive (first, last) program number ranges that the state reserves for district-defined programs.
PROGRAM_RANGES = {GENERAL_INSTRUCTION: (2200, 3599), ACTIVITIES: (3600, 3699)}

# Career course categories by two-digit program prefix, with overrides for prefixes renumbered from 2020 onwards.
CAREER_PROGRAMS = {
    "60": "C09",
    "61": "C10",
    "62": "C13",
    "63": "C11",
    "64": "C12",
    "65": "C13",
    "66": "C14",
    "67": "C15",
    "68": "C16",
}
CAREER_RENUMBERING_YEAR = 2020
RENUMBERED_CAREER_PROGRAMS = {"62": "C12", "64": "C15", "66": "C16"}

# Target category -> function prefixes, for recategorising administration and general instruction respectively.
ADMIN_FUNCTIONS = {SCHOOL_OFFICE: [24], MAINTENANCE: [26], MINOR_CAPITAL: [4]}
GENERAL_FUNCTIONS = {
    ADMIN_PAY: [23, 25],
    STUDENT_SUPPORT: [STUDENT_SUPPORT_FUNCTION],
    **ADMIN_FUNCTIONS,
}

# Target category -> object codes, for salaries booked as general instruction.
SALARY_OBJECTS = {
    ADMIN_PAY: [100, 110, 113, 115, 150, 151, 152],
    "B05": [144],
    STUDENT_SUPPORT: [141, 142, 143],
    "E01": [195],
    MEALS: [191],
    MAINTENANCE: [180, 181, 182],
    SCHOOL_OFFICE: [120],
    TRANSPORT: [*_inclusive_range(170, 175)],
}

# Target category -> object codes, for purchases booked as general instruction.
PURCHASE_OBJECTS = {
    "A07": [345],
    ADMIN_PURCHASES: [310, 343, 344, 349, 520, 521, 522, 530, 540, 550],
    SUPPLIES: SUPPLY_OBJECTS,
    MINOR_CAPITAL: [450, 700, 710, 720, 730, 733, 740, 750, 790],
    MEALS: [570, 630],
    MAINTENANCE: [500, *_inclusive_range(620, 626), 629, 680, 731, 739],
    TRANSPORT: [*_inclusive_range(510, 518), *_inclusive_range(681, 684), 732, 735],
}

# Grade band instruction category -> corresponding supplies category.
GRADE_BAND_SUPPLIES = {"F02": "L01", "F03": "L02", "F04": "L03", "F05": "L04"}

# Minor fund name in the audited statements -> category for amounts missing from the ledger.
DEBT_FUND_NAME = "Debt Services Fund"
MINOR_FUNDS = {
    DEBT_FUND_NAME: None,
    "Non K-12 Programs": OUTSIDE_SCHOOL_AGE,
    "School Food Services Fund": MEALS,
    "Student Activities Fund": ACTIVITIES,
    "Student Activity Fund": ACTIVITIES,
    "Tax Increment Financing Fund": OUTSIDE_SCHOOL_AGE,
}

# Categories by which districts break down transport spending in their filings.
TRANSPORT_PURPOSES = [TRANSPORT, "T08", "T09", "T10", OUTSIDE_SCHOOL_AGE]
