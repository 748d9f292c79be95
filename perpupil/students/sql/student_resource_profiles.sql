-- One row per student and year over all districts, placed at the school with most of their seats.
WITH seats AS (
    SELECT j.*, grade_level, low_income, special_ed, ell_status, lscore, mscore, sscore, sgp_mean,
           count(*) OVER (PARTITION BY j.student_id, j.school_year, j.district_id, j.school_number) AS at_school
    FROM student_allocation_job j JOIN class_file USING (row_id)
    WHERE j.student_id IS NOT NULL
)
SELECT student_id, school_year,
       first(district_id ORDER BY at_school DESC, row_id) AS district_id,
       first(school_number ORDER BY at_school DESC, row_id) AS school_number,
       max(grade_level) AS grade_level, count(*) AS seats,
       bool_or((low_income = 1) IS TRUE) AS low_income, bool_or((special_ed = 'Y') IS TRUE) AS special_ed,
       bool_or((ell_status = 'Y') IS TRUE) AS ell,
       max(lscore) AS lscore, max(mscore) AS mscore, max(sscore) AS sscore, max(sgp_mean) AS sgp_mean,
       coalesce(sum(teacher_pay), 0) AS teacher_pay, sum(total_expense_c) AS total_expense, sum(all_cd) AS total_with_capital,
       sum(sum(total_expense_c)) OVER (PARTITION BY student_id ORDER BY school_year) AS cumulative_expense
FROM seats GROUP BY student_id, school_year
