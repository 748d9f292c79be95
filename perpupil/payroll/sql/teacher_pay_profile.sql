-- Each rostered teacher's yearly pay by type, beside their name and licence facts.
WITH pay AS (
    SELECT district_id, fiscal_year AS school_year, teacher_id, count(pay_type) = count(*) AS typed,
           sum(if(pay_type = 'S', amount, 0)) AS s, sum(if(pay_type = 'B', amount, 0)) AS b,
           sum(if(pay_type = 'O', amount, 0)) AS o, sum(if(pay_type = 'NB', amount, 0)) AS nb, sum(amount) AS everything
    FROM payroll_job_with_ids
    GROUP BY district_id, fiscal_year, teacher_id
), names AS (
    SELECT district_id, person_id AS teacher_id, min(last_name || ', ' || first_name) AS name FROM licences GROUP BY ALL
), facts AS (
    SELECT DISTINCT district_id, school_year, person_id AS teacher_id,
           license_level, degree_summary, nonintern_yrs, intern_years, intern_flag
    FROM licences
)
SELECT district_id, school_year, teacher_id, coalesce(name, '') AS teacher_name,
       if(typed, s, NULL)::DECIMAL(18,2) AS inst_pay, if(typed, b, NULL)::DECIMAL(18,2) AS inst_benefits,
       if(typed, o, NULL)::DECIMAL(18,2) AS noninst_pay, if(typed, nb, NULL)::DECIMAL(18,2) AS noninst_benefits,
       (s + b)::DECIMAL(18,2) AS total_instcomp, everything::DECIMAL(18,2) AS total_comp,
       license_level, degree_summary, nonintern_yrs, intern_years, intern_flag
FROM teacher_roster
LEFT JOIN pay USING (district_id, school_year, teacher_id)
LEFT JOIN facts USING (district_id, school_year, teacher_id)
LEFT JOIN names USING (district_id, teacher_id)
