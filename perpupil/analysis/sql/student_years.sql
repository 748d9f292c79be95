-- One row per known student, district and year, with spending, needs and test results.
SELECT j.district_id, j.school_year, j.student_id, max(total_expense_s) AS spent, max(sgp_mean) AS growth,
       count(*) FILTER (low_income = 1) > 0 AS is_low_income, count(*) FILTER (special_ed = 'Y') > 0 AS is_special_ed,
       count(*) FILTER (ell_status = 'Y') > 0 AS is_ell, count(*) FILTER (homeless >= 1) > 0 AS is_homeless,
       [max(p.lprof) FILTER (p.lprof BETWEEN 1 AND 4), max(p.mprof) FILTER (p.mprof BETWEEN 1 AND 4),
        max(p.sprof) FILTER (p.sprof BETWEEN 1 AND 4)] AS levels
FROM student_allocation_job j JOIN class_file USING (row_id) JOIN proficiency_and_growth_labels p USING (row_id)
WHERE j.student_id IS NOT NULL
GROUP BY j.district_id, j.school_year, j.student_id
