-- Cleaned pay lines with their best rostered teacher, pay type and instructional flag.
WITH chosen AS (
    SELECT l.district_id, l.fiscal_year, l.employee_id, l.teacher_id
    FROM employee_teacher_links l
    JOIN teacher_roster r ON r.district_id = l.district_id AND r.school_year = l.fiscal_year AND r.teacher_id = l.teacher_id
    QUALIFY row_number() OVER (PARTITION BY l.district_id, l.fiscal_year, l.employee_id ORDER BY match_pass, l.teacher_id) = 1
), typed AS (
    SELECT p.* EXCLUDE (licence_id, account_no), teacher_id,
           CASE WHEN teacher_id IS NULL THEN NULL WHEN u_object::VARCHAR LIKE '2%' THEN 'B' ELSE c.pay_type END AS pay_type
    FROM payroll_clean p
    LEFT JOIN chosen USING (district_id, fiscal_year, employee_id)
    LEFT JOIN state_chart c ON c.sheet = 'pay_code' AND c.code = u_object
)
SELECT *, CASE WHEN pay_type IN ('S', 'B') THEN 1 ELSE 0 END AS incourse FROM typed
