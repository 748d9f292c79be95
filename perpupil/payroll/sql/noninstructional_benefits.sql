-- Teachers' lines, with benefits reclassified where none of the year's pay was for teaching.
WITH shared AS (
    SELECT *, CASE WHEN count(pay_type) OVER w = count(*) OVER w THEN
                  (sum(if(pay_type = 'S', amount, 0)) OVER w)::DOUBLE
                  / nullif(sum(if(pay_type IN ('S', 'O'), amount, 0)) OVER w, 0)::DOUBLE END AS salary_share
    FROM payroll_job_with_ids
    WHERE teacher_id IS NOT NULL
    WINDOW w AS (PARTITION BY district_id, fiscal_year, teacher_id)
), retyped AS (
    SELECT line_id, district_id, fiscal_year, teacher_id, amount, salary_share,
           if(pay_type = 'B' AND salary_share = 0, 'NB', pay_type) AS pay_type
    FROM shared
)
SELECT *, if(pay_type IN ('S', 'B'), 1, 0) AS incourse FROM retyped
