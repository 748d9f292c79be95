-- The same when licence ids are ignored: lines merge across them, and names alone find the teacher.
WITH merged AS (
    SELECT min(line_id) AS line_id, district_id, fiscal_year, employee_id, name, description,
           u_fund, u_location, u_program, u_function, u_object, sum(amount)::DECIMAL(18,2) AS amount, account_no
    FROM payroll_clean
    GROUP BY ALL
), chosen AS (
    SELECT district_id, school_year AS fiscal_year, employee_id, teacher_id
    FROM teacher_name_match
    QUALIFY row_number() OVER (PARTITION BY district_id, school_year, employee_id ORDER BY match_pass, teacher_id) = 1
), typed AS (
    SELECT p.* EXCLUDE (account_no), teacher_id,
           CASE WHEN teacher_id IS NULL THEN NULL WHEN u_object::VARCHAR LIKE '2%' THEN 'B' ELSE c.pay_type END AS pay_type
    FROM merged p
    LEFT JOIN chosen USING (district_id, fiscal_year, employee_id)
    LEFT JOIN state_chart c ON c.sheet = 'pay_code' AND c.code = u_object
)
SELECT *, CASE WHEN pay_type IN ('S', 'B') THEN 1 ELSE 0 END AS incourse FROM typed
