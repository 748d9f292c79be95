-- The pay profile without instructional pay in the years that the exclusion list names.
WITH marked AS (
    SELECT *, school_year >= 2014 AND EXISTS (
        SELECT 1 FROM teacher_exclusions x
        WHERE x.district_id = p.district_id AND x.teacher_id = p.teacher_id
          AND (contains(upper(years_text), 'ALL') OR contains(years_text, school_year::VARCHAR))) AS excluded
    FROM teacher_pay_profile p
)
SELECT district_id, school_year, teacher_id, excluded, teacher_name,
       if(excluded, 0, inst_pay) AS inst_pay, if(excluded, 0, inst_benefits) AS inst_benefits, noninst_pay,
       if(excluded, m.inst_benefits + noninst_benefits, noninst_benefits)::DECIMAL(18,2) AS noninst_benefits,
       if(excluded, 0, total_instcomp) AS total_instcomp, total_comp
FROM marked m
