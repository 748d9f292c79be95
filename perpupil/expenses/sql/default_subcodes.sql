-- Every expense with its account descriptions and the chart's category.
SELECT ledger_id, line_id, district_id, fiscal_year, total, fund_desc, p_desc, f_desc, o_desc, subcode, default_aspect
FROM rows_with_defaults
