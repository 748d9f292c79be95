-- Instructional pay per year, against the year before.
WITH yearly AS (
    SELECT district_id, fiscal_year, count(DISTINCT teacher_id) FILTER (incourse = 1) AS teachers,
           sum(if(incourse = 1, amount, 0))::DECIMAL(18,2) AS incourse_total
    FROM payroll_job_with_ids
    GROUP BY ALL
)
SELECT y.*, p.incourse_total AS previous_total,
       (y.incourse_total - p.incourse_total)::DOUBLE / nullif(p.incourse_total, 0)::DOUBLE AS change
FROM yearly y LEFT JOIN yearly p ON p.district_id = y.district_id AND p.fiscal_year = y.fiscal_year - 1
