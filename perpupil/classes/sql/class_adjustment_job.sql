-- Each seat's shares of its teacher's instructional pay.
WITH taught AS (
    SELECT w.*, p.* EXCLUDE (district_id, school_year, teacher_id), if(excluded, 0, r.inex_class) AS included, r.inex_viz_class
    FROM class_weights w
    LEFT JOIN teacher_pay_after_exclusions p USING (district_id, school_year, teacher_id)
    JOIN class_file r USING (row_id)
), parts AS (
    SELECT *, if(included = 1, wgt / nullif(sum(wgt) OVER t, 0), NULL) AS by_student,
           if(included = 1, wgt_std_c / nullif(sum(wgt_std_c) OVER t, 0), NULL) AS by_class
    FROM taught
    WINDOW t AS (PARTITION BY district_id, school_year, teacher_id, included)
)
SELECT row_id, district_id, school_year, school_number, student_id, class_id, teacher_id, teacher_name, included AS inex_class,
       if(coalesce(total_instcomp, 0) = 0 OR coalesce(teacher_name, '') = '' OR included = 0, 0, inex_viz_class) AS inex_viz_class,
       wgt, wgt_std_c, total_instcomp * by_student AS a_wgta, total_instcomp * by_class AS a_wgtc,
       inst_benefits * by_class AS b_wgtc, inst_pay * by_class AS w_wgtc
FROM parts
