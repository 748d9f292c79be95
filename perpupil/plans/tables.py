"""Output tables published by the jobs. Large tables are partitioned by district; small reports are not."""

from perpupil.classes.entities import ENTITIES
from perpupil.sources.results import Table

# Payroll job
FLAGGED_PAYROLL = Table("flagged_payroll", by_district=True)
TEACHER_PAY_PROFILE = Table("teacher_pay_profile", by_district=True)
TEACHER_ID_CROSSWALK = Table("teacher_id_crosswalk", by_district=True)
UNMATCHED_TEACHERS = Table("unmatched_teachers")
DUPLICATE_MATCHES = Table("duplicate_matches")
PAY_OUTLIERS = Table("pay_outliers")
PAYROLL_CHECKS = Table("payroll_checks")

# Class job
CLASS_ROWS = Table("class_rows", by_district=True)
SEAT_LABELS = Table("seat_labels", bucketed_by="row_id")
ENTITY_TABLES = {name: Table(f"mended_{name}") for name in ENTITIES}
TEACHER_PAY = Table("teacher_pay", by_district=True)
FINAL_PAYROLL = Table("final_payroll", by_district=True)
CLASS_DASHBOARD = Table("class_dashboard", by_district=True)
UNMAPPED_SCHOOLS = Table("unmapped_schools")
UNMAPPED_HOME_SCHOOLS = Table("unmapped_home_schools")
EXCLUSION_CHECKS = Table("exclusion_checks")
TEACHER_PAY_CHECKS = Table("teacher_pay_checks")

# Expense job
SPENDING_MATRIX = Table("spending_matrix", "csv", by_district=True)
EXPENSE_EXPORT = Table("expense_export", "export")
NEW_CODES = Table("new_codes")
NEW_LOCATIONS = Table("new_locations")
UNMAPPED_LOCATIONS = Table("unmapped_locations")
UNCATEGORISED_SPENDING = Table("uncategorised_spending")
DUPLICATE_DESCRIPTIONS = Table("duplicate_descriptions")
INCOMPLETE_EXPENSES = Table("incomplete_expenses")
OWN_CATEGORIES = Table("own_categories")
UNEXPLAINED_SUBCODES = Table("unexplained_subcodes")

# Student job
STUDENT_SPENDING = Table("student_spending", by_district=True, year="school_year")
MONEY_POOLS = Table("money_pools", year="school_year")
RULE_WEIGHTS = Table("rule_weights")
CLASS_EXPORT = Table("class_export", "export")
RULE_COVERAGE = Table("rule_coverage")
RECORD_MATCHES = Table("record_matches")
EXPLAINERS = Table("explainers", "csv", by_district=True)
EXPLAINER_GAPS = Table("explainer_gaps")
UNALLOCATED_MONEY = Table("unallocated_money")
GRAND_TOTAL_CHECKS = Table("grand_total_checks")

# Restatement after late uploads
CHANGED_POOLS = Table("changed_pools", year="school_year")
RESTATEMENTS = Table("restatements", by_district=True, year="school_year")

# Written on demand
WIDE_MATRIX = Table("spending_matrix_wide")
STUDENT_PROFILES = Table("student_profiles")

# Maps each statewide database table to the export it is loaded from.
EXPORTS = {"expense": EXPENSE_EXPORT, "class": CLASS_EXPORT}

# Before results are released publicly, every check row should pass and every error table should be empty.
CHECKS = [PAYROLL_CHECKS, EXCLUSION_CHECKS, TEACHER_PAY_CHECKS, GRAND_TOTAL_CHECKS]
ERROR_TABLES = [
    UNMAPPED_SCHOOLS,
    UNMAPPED_LOCATIONS,
    DUPLICATE_DESCRIPTIONS,
    INCOMPLETE_EXPENSES,
    UNEXPLAINED_SUBCODES,
    EXPLAINER_GAPS,
    UNALLOCATED_MONEY,
]
