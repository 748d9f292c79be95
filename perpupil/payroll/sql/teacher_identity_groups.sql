-- Ties between teachers and employees, under the lowest teacher that each can reach.
WITH RECURSIVE tied AS (
    SELECT district_id, teacher_id, employee_id FROM teacher_name_match
    UNION SELECT district_id, licence_id, employee_id FROM payroll WHERE licence_id IS NOT NULL
), reach AS (
    SELECT district_id, teacher_id, teacher_id AS reached FROM tied
    UNION
    SELECT r.district_id, r.teacher_id, b.teacher_id
    FROM reach r
    JOIN tied a ON a.district_id = r.district_id AND a.teacher_id = r.reached
    JOIN tied b ON b.district_id = a.district_id AND b.employee_id = a.employee_id
), lowest AS (
    SELECT district_id, teacher_id, min(reached) AS group_id FROM reach GROUP BY ALL
)
SELECT district_id, teacher_id, employee_id, group_id,
       count(DISTINCT teacher_id) OVER w AS teachers, count(DISTINCT employee_id) OVER w AS employees
FROM tied JOIN lowest USING (district_id, teacher_id)
WINDOW w AS (PARTITION BY district_id, group_id)
