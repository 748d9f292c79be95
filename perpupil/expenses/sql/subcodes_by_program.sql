-- Categories after the rules on programs.
SELECT ledger_id, line_id, district_id, fiscal_year, u_program, total, p_desc, subcode FROM rows_by_program
