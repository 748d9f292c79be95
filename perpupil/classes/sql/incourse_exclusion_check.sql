-- Instructional payroll against the teachers' pay profile, both after exclusions.
WITH booked AS (
    SELECT p.district_id, fiscal_year,
           sum(if(incourse = 1 AND excluded, amount, 0))::DECIMAL(18,2) AS excluded_total,
           sum(if(incourse = 1 AND excluded IS NOT TRUE, amount, 0))::DECIMAL(18,2) AS incourse_total
    FROM payroll_job_with_ids p LEFT JOIN teacher_pay_after_exclusions t
         ON t.district_id = p.district_id AND t.school_year = p.fiscal_year AND t.teacher_id = p.teacher_id
    GROUP BY ALL
), profile AS (
    SELECT district_id, school_year AS fiscal_year, sum(total_instcomp) AS paid FROM teacher_pay_after_exclusions GROUP BY ALL
)
SELECT booked.*, coalesce(paid, 0)::DECIMAL(18,2) AS profile_total, incourse_total = profile_total AS passed
FROM booked LEFT JOIN profile USING (district_id, fiscal_year)
