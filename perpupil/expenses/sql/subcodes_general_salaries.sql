-- Categories after the rules on general salaries.
SELECT ledger_id, line_id, district_id, fiscal_year, u_function, u_object, total, subcode FROM rows_general_salaries
