"""Explicit schemas for the input tables. Schemas are never inferred, so codes keep their leading zeros."""

CLASS_FILE = """
    row_id BIGINT, district_id BIGINT, school_year INT, school_number STRING, school STRING,
    student_id BIGINT, ss_id BIGINT, class_id BIGINT, teacher_id BIGINT,
    core_code STRING, core_short_desc STRING, school_course_title STRING, subject STRING, subject2 STRING,
    ap INT, ce INT, ib INT, dli INT, institutional_setting STRING, term_student STRING, period_student STRING,
    t_scale DOUBLE, clength_student DOUBLE, clength_class DOUBLE, start_student DOUBLE, end_student DOUBLE,
    inex_class INT, inex_viz_class INT, grade_level INT, gpa DOUBLE,
    total_membership DOUBLE, attendance DOUBLE, membership_days DOUBLE, yic_membership_days DOUBLE,
    special_ed STRING, ell_status STRING, gifted STRING, low_income INT, migrant INT, mobile INT,
    chronically_absent INT, race_american_indian INT, homeless INT,
    disability_code_1 STRING, disability_code_2 STRING, disability_code_3 STRING,
    environment_1 STRING, environment_2 STRING, hs_completion_status STRING, title_i INT, title_i_program STRING,
    lprof DOUBLE, lscore DOUBLE, lsgp DOUBLE, mean_l DOUBLE, lab_mean_l STRING,
    mprof DOUBLE, mscore DOUBLE, msgp DOUBLE, mean_m DOUBLE, lab_mean_m STRING,
    sprof DOUBLE, sscore DOUBLE, ssgp DOUBLE, mean_s DOUBLE, lab_mean_s STRING,
    sgp_mean DOUBLE, act_composite DOUBLE, ap_test_score DOUBLE
"""

PAYROLL = """
    line_id BIGINT, district_id BIGINT, fiscal_year INT, employee_id STRING, licence_id BIGINT,
    name STRING, account_no STRING, description STRING, amount DECIMAL(18,2)
"""

LEDGER = """
    ledger_id BIGINT, district_id BIGINT, fiscal_year INT,
    u_fund INT, u_location STRING, u_program STRING, u_function INT, u_object INT,
    name STRING, description STRING, total DECIMAL(18,2),
    org2 STRING, program2 STRING, function2 STRING, cat2 STRING,
    posting_date DATE, batch_id BIGINT, loaded_at TIMESTAMP
"""

LICENCES = """
    person_id BIGINT, district_id BIGINT, school_year INT,
    first_name STRING, middle_name STRING, last_name STRING, maiden_name STRING,
    license_level STRING, degree_summary STRING, nonintern_yrs DOUBLE, intern_years DOUBLE, intern_flag INT
"""

TEACHER_EXCLUSIONS = "teacher_id BIGINT, district_id BIGINT, years_text STRING"

STUDENT_SERVICES = """
    student_id BIGINT, district_id BIGINT, school_year INT, school_number INT,
    service STRING, real_data INT, eligibility INT, meal_count DOUBLE
"""

COURSE_GRADES = """
    ss_id BIGINT, district_id BIGINT, school_year INT, core_code STRING, teacher_id BIGINT, gpa_points DOUBLE
"""

DISTRICTS = """
    district_id BIGINT, district_code STRING, entity_name STRING, short_name STRING, district_location STRING
"""

LOCATION_CROSSWALK = "row_no BIGINT, district_id BIGINT, location_code STRING, school STRING, school_level STRING"

ACCOUNT_CHART = """
    row_no BIGINT, sheet STRING, district_id BIGINT, code INT, description STRING, subcode STRING,
    start_year INT, pay_type STRING, in_expense INT
"""

SPENDING_CATEGORIES = """
    subcode STRING, expense_category STRING, pc STRING, pc_name STRING, tc_name STRING, course_subject STRING,
    explainer STRUCT<allocated_to: STRING, why: STRING>, weight_by STRING,
    weight_rule ARRAY<STRUCT<alt: INT, field: STRING, op: STRING, args: ARRAY<STRING>>>
"""

DISTRICT_FILINGS = """
    district_id BIGINT, fiscal_year INT,
    fund_checks ARRAY<STRUCT<u_fund: INT, fund_name: STRING, percent_diff: DOUBLE, difference: DECIMAL(18,2)>>,
    debt ARRAY<STRUCT<subcode: STRING, total: DECIMAL(18,2), description: STRING>>,
    depreciation DECIMAL(18,2),
    t01 DECIMAL(5,4), t08 DECIMAL(5,4), t09 DECIMAL(5,4), t10 DECIMAL(5,4), x99 DECIMAL(5,4)
"""

DISTRICT_CORRECTIONS = """
    row_no BIGINT, district_id BIGINT, point STRING, where_equal MAP<STRING, STRING>, set_values MAP<STRING, STRING>
"""

DISTRICT_RULES = """
    row_no BIGINT, district_id BIGINT, point STRING,
    tests ARRAY<STRUCT<field: STRING, op: STRING, args: ARRAY<STRING>>>, set_values MAP<STRING, STRING>
"""

DISTRICT_CATEGORIES = """
    row_no BIGINT, district_id BIGINT, subcode STRING, tc_name STRING, course_subject STRING, weight_by STRING,
    weight_rule ARRAY<STRUCT<alt: INT, field: STRING, op: STRING, args: ARRAY<STRING>>>
"""

ENTITY_CORRECTIONS = """
    row_no BIGINT, district_id BIGINT, entity STRING, key MAP<STRING, STRING>, set_values MAP<STRING, STRING>
"""

DISTRICT_EXPLAINERS = """
    row_no BIGINT, district_id BIGINT, subcode STRING, expense_category STRING, allocated_to STRING, why STRING
"""

REQUIRED_TABLES = {
    "class_file": CLASS_FILE,
    "payroll": PAYROLL,
    "ledger": LEDGER,
    "licences": LICENCES,
    "teacher_exclusions": TEACHER_EXCLUSIONS,
    "student_services": STUDENT_SERVICES,
    "districts": DISTRICTS,
    "location_crosswalk": LOCATION_CROSSWALK,
    "account_chart": ACCOUNT_CHART,
    "spending_categories": SPENDING_CATEGORIES,
    "district_filings": DISTRICT_FILINGS,
}

CORRECTION_TABLES = {
    "district_corrections": DISTRICT_CORRECTIONS,
    "district_rules": DISTRICT_RULES,
}
# Categories that have a column in the statewide database, listed separately for districts and charter schools.
CATEGORY_LISTS = {
    "district_category_list": "subcode STRING",
    "charter_category_list": "subcode STRING",
}
OPTIONAL_TABLES = {
    "course_grades": COURSE_GRADES,
    "district_categories": DISTRICT_CATEGORIES,
    "district_explainers": DISTRICT_EXPLAINERS,
    "entity_corrections": ENTITY_CORRECTIONS,
    **CORRECTION_TABLES,
    **CATEGORY_LISTS,
}

TABLES = REQUIRED_TABLES | OPTIONAL_TABLES

# Columns that input files may omit; missing columns are read as null.
OPTIONAL_COLUMNS = {"payroll": {"licence_id"}, "district_filings": {"debt"}}

# Tables whose size determines the number of shuffle partitions.
LARGEST_TABLES = ["class_file", "payroll", "ledger"]

# Tables that are maintained in spreadsheets and may therefore be supplied as CSV.
MANUALLY_MAINTAINED_TABLES = {
    "districts",
    "teacher_exclusions",
    "account_chart",
    "location_crosswalk",
    "district_explainers",
    *CATEGORY_LISTS,
}

# Tables that are read in full even under a district filter, so that all districts' exports have the same columns.
CATEGORY_TABLES = {"spending_categories", "district_categories", *CATEGORY_LISTS}
