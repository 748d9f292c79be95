-- What the chart and its updates say about each program, in each year in which it is used.
WITH used AS (SELECT u_program, fiscal_year FROM ledger UNION SELECT u_program, fiscal_year FROM payroll_clean)
SELECT u_program, fiscal_year, if(u.row_no IS NULL, p.description, u.description) AS p_desc,
       if(u.row_no IS NULL, p.subcode, u.subcode) AS p_subcode
FROM used
LEFT JOIN state_chart p ON p.sheet = 'program' AND p.program = u_program
LEFT JOIN program_rows u ON u.sheet = 'program_update' AND u.program = u_program AND u.start_year <= fiscal_year
QUALIFY row_number() OVER (PARTITION BY u_program, fiscal_year ORDER BY u.row_no DESC) = 1
