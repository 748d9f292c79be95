-- Name matches for employees and teachers without a given licence id, else the given ids.
WITH by_name AS (
    SELECT district_id, school_year AS fiscal_year, employee_id, teacher_id, match_pass
    FROM teacher_name_match m
    WHERE NOT EXISTS (SELECT 1 FROM payroll p WHERE p.district_id = m.district_id AND p.licence_id = m.teacher_id)
      AND EXISTS (SELECT 1 FROM payroll p WHERE p.district_id = m.district_id AND p.fiscal_year = m.school_year
                  AND p.employee_id = m.employee_id AND p.licence_id IS NULL)
)
SELECT * FROM by_name
UNION
SELECT district_id, fiscal_year, employee_id, licence_id, 0
FROM payroll ANTI JOIN by_name USING (district_id, fiscal_year, employee_id)
WHERE licence_id IS NOT NULL
