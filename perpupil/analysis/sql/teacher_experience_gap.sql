-- The teachers of low-income students and of the others, weighted by student time, by district and statewide.
WITH taught AS (
    SELECT j.district_id, j.school_year, j.teacher_id, wgt, nonintern_yrs, intern_flag, total_instcomp,
           coalesce(low_income = 1, false) AS low_income
    FROM class_adjustment_job j LEFT JOIN teacher_pay_profile USING (district_id, school_year, teacher_id)
    JOIN class_file USING (row_id)
    WHERE j.inex_class = 1 AND j.teacher_id IS NOT NULL AND j.student_id IS NOT NULL
)
SELECT district_id, school_year, low_income, count(*) AS seats, count(DISTINCT teacher_id) AS teachers,
       count(*) - count(nonintern_yrs) AS unknown_seats,
       sum(wgt * nonintern_yrs) / nullif(sum(wgt) FILTER (nonintern_yrs IS NOT NULL), 0) AS mean_experience,
       sum(wgt * intern_flag) / nullif(sum(wgt) FILTER (intern_flag IS NOT NULL), 0) AS intern_share,
       sum(wgt * total_instcomp) / nullif(sum(wgt) FILTER (total_instcomp IS NOT NULL), 0) AS mean_compensation
FROM taught
GROUP BY GROUPING SETS ((district_id, school_year, low_income), (school_year, low_income))
