-- Seats with teacher pay, worded flags, and their class's most frequent title and grade.
WITH counted AS (
    SELECT *, [-count(*) OVER t, min(row_id) OVER t] AS title_standing, [-count(*) OVER g, min(row_id) OVER g] AS grade_standing
    FROM school_age_rows
    WINDOW t AS (PARTITION BY district_id, class_id, school_course_title), g AS (PARTITION BY district_id, class_id, grade_level)
)
SELECT row_id, j.district_id, j.school_year, j.student_id, j.class_id, j.teacher_id, teacher_name, school_course_title,
       first_value(school_course_title) OVER (PARTITION BY j.district_id, j.class_id ORDER BY title_standing) AS title_of_class,
       first_value(grade_level) OVER (PARTITION BY j.district_id, j.class_id ORDER BY grade_standing) AS grade_level_of_class,
       if(low_income = 1, '', 'Not ') || 'Low Income' AS low_income,
       if(special_ed = 'Y', '', 'Not ') || 'Special Ed' AS special_ed,
       if(ell_status = 'Y', '', 'Not ') || 'ELL' AS ell_status,
       j.inex_class, j.inex_viz_class, wgt, a_wgtc
FROM class_adjustment_job j JOIN counted USING (row_id)
