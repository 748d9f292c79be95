-- Categories after the rules on roles and places.
SELECT ledger_id, line_id, district_id, fiscal_year, u_location, total, subcode FROM rows_by_role_and_place
