-- Matched pairs whose teacher or employee is also in another pair.
SELECT district_id, teacher_id, employee_id,
       count(*) OVER (PARTITION BY district_id, teacher_id) AS employees_of_teacher,
       count(*) OVER (PARTITION BY district_id, employee_id) AS teachers_of_employee,
       min(school_year) AS first_year, max(school_year) AS last_year, min(match_pass) AS best_pass
FROM teacher_name_match
GROUP BY district_id, teacher_id, employee_id
QUALIFY employees_of_teacher > 1 OR teachers_of_employee > 1
