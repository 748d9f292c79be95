-- Pay lines merged to account level, with split account codes and one name per employee.
WITH names AS (
    SELECT district_id, employee_id, upper(name) AS spelling
    FROM payroll
    GROUP BY district_id, employee_id, upper(name)
    QUALIFY row_number() OVER (PARTITION BY district_id, employee_id ORDER BY count(*) DESC, min(line_id)) = 1
), merged AS (
    SELECT min(line_id) AS line_id, district_id, fiscal_year, employee_id, licence_id, account_no, description,
           sum(amount)::DECIMAL(18,2) AS amount
    FROM payroll
    GROUP BY district_id, fiscal_year, employee_id, licence_id, account_no, description
), pieces AS (
    SELECT *, CASE WHEN len(string_split(account_no, '-')) IN (5, 6) THEN string_split(account_no, '-') END AS p
    FROM merged
)
SELECT line_id, district_id, fiscal_year, employee_id, licence_id, spelling AS name, account_no, description,
       CASE WHEN regexp_full_match(p[1], '[0-9]{1,9}') THEN p[1]::INT END AS u_fund,
       repeat('0', greatest(3 - length(p[2]), 0)) || p[2] AS u_location,
       repeat('0', greatest(4 - length(p[-3]), 0)) || p[-3] AS u_program,
       CASE WHEN regexp_full_match(p[-2], '[0-9]{1,9}') THEN p[-2]::INT END AS u_function,
       CASE WHEN regexp_full_match(p[-1], '[0-9]{1,9}') THEN p[-1]::INT END AS u_object,
       amount
FROM pieces JOIN names USING (district_id, employee_id)
