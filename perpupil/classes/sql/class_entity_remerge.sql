-- Every class row joined to all versions of each entity; with a null in the key it keeps its own facts.
SELECT r.row_id,
       if(r.student_id IS NULL, r.special_ed, e.special_ed) AS special_ed,
       if(r.student_id IS NULL, r.ell_status, e.ell_status) AS ell_status,
       if(r.student_id IS NULL, r.low_income, e.low_income) AS low_income,
       if(r.student_id IS NULL, r.homeless, e.homeless) AS homeless,
       if(r.student_id IS NULL, r.disability_code_1, d.disability_code_1) AS disability_code_1,
       if(r.student_id IS NULL, r.environment_1, d.environment_1) AS environment_1,
       if(r.student_id IS NULL, r.act_composite, a.act_composite) AS act_composite,
       if(r.student_id IS NULL OR r.core_code IS NULL, r.ap_test_score, p.ap_test_score) AS ap_test_score,
       if(r.student_id IS NULL, r.ss_id, s.ss_id) AS ss_id,
       if(r.core_code IS NULL, r.core_short_desc, c.core_short_desc) AS core_short_desc,
       if(r.core_code IS NULL, r.subject, c.subject) AS subject,
       n.school, t.title_i, t.title_i_program, count(*) OVER (PARTITION BY r.row_id) AS copies
FROM school_age_rows r
LEFT JOIN (SELECT DISTINCT district_id, school_year, school_number, student_id, special_ed, ell_status, low_income, homeless
           FROM school_age_rows) e USING (district_id, school_year, school_number, student_id)
LEFT JOIN (SELECT DISTINCT district_id, school_year, school_number, student_id, disability_code_1, environment_1
           FROM school_age_rows) d USING (district_id, school_year, school_number, student_id)
LEFT JOIN (SELECT DISTINCT district_id, school_year, student_id, act_composite
           FROM school_age_rows) a USING (district_id, school_year, student_id)
LEFT JOIN (SELECT DISTINCT district_id, school_year, school_number, student_id, core_code, ap_test_score
           FROM school_age_rows) p USING (district_id, school_year, school_number, student_id, core_code)
LEFT JOIN (SELECT DISTINCT district_id, student_id, ss_id FROM school_age_rows) s USING (district_id, student_id)
LEFT JOIN (SELECT DISTINCT district_id, core_code, core_short_desc, subject
           FROM school_age_rows) c USING (district_id, core_code)
LEFT JOIN (SELECT DISTINCT district_id, school_number, school FROM school_age_rows) n USING (district_id, school_number)
LEFT JOIN (SELECT DISTINCT district_id, school_year, school_number, title_i, title_i_program
           FROM school_age_rows) t USING (district_id, school_year, school_number)
