-- Expenses and adjustments, each missing description taken from the nearest earlier line, else later one.
WITH lines AS (
    SELECT ledger_id, line_id, district_id, fiscal_year, u_fund, u_location, u_program, u_function, u_object,
           description, total, subcode, fund_desc, p_desc, f_desc, o_desc
    FROM rows_final
    UNION ALL BY NAME
    SELECT *, 'CAFR ADJUSTMENT' AS description, '0000' AS u_program, 0 AS u_function, 0 AS u_object FROM fund_imputation
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY ledger_id NULLS LAST, line_id NULLS LAST, fiscal_year, fund_desc NULLS LAST) AS n
    FROM lines
)
SELECT * EXCLUDE (n) REPLACE (
    coalesce(last_value(fund_desc IGNORE NULLS) OVER (PARTITION BY district_id, u_fund ORDER BY n),
             last_value(fund_desc IGNORE NULLS) OVER (PARTITION BY district_id, u_fund ORDER BY n DESC)) AS fund_desc,
    coalesce(last_value(p_desc IGNORE NULLS) OVER (PARTITION BY district_id, u_program ORDER BY n),
             last_value(p_desc IGNORE NULLS) OVER (PARTITION BY district_id, u_program ORDER BY n DESC)) AS p_desc,
    coalesce(last_value(f_desc IGNORE NULLS) OVER (PARTITION BY district_id, u_function ORDER BY n),
             last_value(f_desc IGNORE NULLS) OVER (PARTITION BY district_id, u_function ORDER BY n DESC)) AS f_desc,
    coalesce(last_value(o_desc IGNORE NULLS) OVER (PARTITION BY district_id, u_object ORDER BY n),
             last_value(o_desc IGNORE NULLS) OVER (PARTITION BY district_id, u_object ORDER BY n DESC)) AS o_desc)
FROM ordered
