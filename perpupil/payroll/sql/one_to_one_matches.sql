-- Each district-year's matches walked through in order, remembering the teachers and employees used.
WITH RECURSIVE queue AS (
    SELECT *, row_number() OVER (PARTITION BY district_id, school_year ORDER BY match_pass, teacher_id, employee_id) AS turn
    FROM teacher_name_match
), walk AS (
    SELECT district_id, school_year, turn, true AS accepted, [teacher_id] AS teachers, [employee_id] AS employees
    FROM queue
    WHERE turn = 1
    UNION ALL
    SELECT q.district_id, q.school_year, q.turn,
           NOT (list_contains(w.teachers, teacher_id) OR list_contains(w.employees, employee_id)) AS free,
           if(free, list_append(w.teachers, teacher_id), w.teachers),
           if(free, list_append(w.employees, employee_id), w.employees)
    FROM walk w JOIN queue q ON q.district_id = w.district_id AND q.school_year = w.school_year AND q.turn = w.turn + 1
)
SELECT district_id, school_year, teacher_id, employee_id, match_pass, accepted
FROM queue JOIN walk USING (district_id, school_year, turn)
