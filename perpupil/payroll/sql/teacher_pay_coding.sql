-- Teacher pay by description, function, object and type.
SELECT district_id, description, u_function, u_object, pay_type, min(fiscal_year) AS first_year,
       max(fiscal_year) AS last_year, count(*) AS pay_rows, sum(amount)::DECIMAL(18,2) AS amount
FROM payroll_job_with_ids
WHERE teacher_id IS NOT NULL
GROUP BY ALL
