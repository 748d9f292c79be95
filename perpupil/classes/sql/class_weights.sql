-- Each seat's share of its class and of its student's year.
WITH timed AS (
    SELECT *, t_scale * clength_student AS x, coalesce(x / nullif(clength_class, 0), 0) AS wgt_wd FROM school_age_rows
), grouped AS (
    SELECT *, count(*) OVER c AS nstud_class, sum(wgt_wd) OVER c AS no_stus,
           if(bool_or(x IS NULL OR start_student IS NULL OR end_student IS NULL) OVER s, 0,
              coalesce(x / nullif(sum(x) OVER s, 0) * (max(end_student) OVER s - min(start_student) OVER s), 0)) AS wgt
    FROM timed
    WINDOW c AS (PARTITION BY district_id, class_id), s AS (PARTITION BY district_id, school_year, student_id)
)
SELECT row_id, district_id, school_year, school_number, student_id, class_id, teacher_id, nstud_class, no_stus, wgt_wd,
       coalesce(wgt_wd / nullif(no_stus, 0), 0) AS wgt_std_c, wgt,
       coalesce(wgt * attendance / nullif(total_membership, 0), 0) AS wgt_attend
FROM grouped
