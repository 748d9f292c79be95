-- Instructional payroll against the teacher pay on the seats.
WITH booked AS (
    SELECT district_id, fiscal_year, sum(if(incourse = 1, total, 0))::DECIMAL(18,2) AS incourse_total
    FROM payroll_final_incourse
    GROUP BY ALL
), shared AS (
    SELECT district_id, school_year AS fiscal_year, sum(a_wgtc) AS total FROM class_adjustment_job GROUP BY ALL
)
SELECT booked.*, coalesce(total, 0) AS allocated, abs(incourse_total - allocated) < 0.5 AS passed
FROM booked LEFT JOIN shared USING (district_id, fiscal_year)
