-- Each district's matrix against what its seats received besides teacher pay.
WITH booked AS (
    SELECT district_id, sum(total) FILTER (subcode NOT IN ('D50', 'X99')) AS current_costs,
           sum(total) FILTER (subcode NOT IN ('X99', 'Y99')) AS all_costs
    FROM expense_allocation_job JOIN years_taught USING (district_id)
    WHERE fiscal_year BETWEEN first_year AND last_year
    GROUP BY ALL
), received AS (
    SELECT district_id, sum(total_expense_c - coalesce(teacher_pay, 0)) AS current_costs,
           sum(all_cd - coalesce(teacher_pay, 0)) AS all_costs
    FROM student_allocation_job
    GROUP BY ALL
), compared AS (
    SELECT district_id, unnest(['without_capital', 'with_capital']) AS basis,
           coalesce(unnest([b.current_costs, b.all_costs]), 0)::DECIMAL(18,2) AS matrix_total,
           unnest([r.current_costs, r.all_costs]) AS allocated
    FROM received r LEFT JOIN booked b USING (district_id)
)
SELECT *, abs(matrix_total - allocated) < 0.5 AS passed FROM compared
