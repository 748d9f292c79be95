-- Codings of teacher pay that a district used only in its latest year.
WITH taught AS (
    SELECT *, max(fiscal_year) OVER (PARTITION BY district_id) AS last_year
    FROM payroll_job_with_ids
    QUALIFY teacher_id IS NOT NULL
), aspects AS (
    SELECT * REPLACE (NULL::INT AS u_function, NULL::INT AS u_object), 'description' AS aspect FROM taught
    UNION ALL SELECT * REPLACE (NULL AS description, NULL AS u_function), 'object' FROM taught
    UNION ALL SELECT * REPLACE (NULL AS description, NULL AS u_object), 'function' FROM taught
    UNION ALL SELECT *, 'combination' FROM taught
), novel AS (
    SELECT * FROM aspects
    QUALIFY min(fiscal_year) OVER (PARTITION BY district_id, aspect, description, u_function, u_object) = last_year
)
SELECT district_id, aspect, description, u_function, u_object, pay_type,
       count(*) AS pay_rows, sum(amount)::DECIMAL(18,2) AS amount
FROM novel
GROUP BY ALL
