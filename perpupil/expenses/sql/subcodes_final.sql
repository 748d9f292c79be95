-- Categories after all rules, before and after teacher pay is set apart.
SELECT ledger_id, line_id, district_id, fiscal_year, u_fund, u_location, total, rule_subcode, subcode FROM rows_final
