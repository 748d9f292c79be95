-- Each student-year's money in every reporting category.
WITH parts AS (
    SELECT district_id, school_year, student_id, tc_name, amount FROM seat_shares JOIN spending_categories USING (subcode)
    UNION ALL
    SELECT *, unnest((SELECT list(DISTINCT tc_name) FROM spending_categories)), 0
    FROM (SELECT DISTINCT district_id, school_year, student_id FROM class_weights)
)
SELECT district_id, school_year, student_id, tc_name, sum(amount) AS amount FROM parts WHERE tc_name IS NOT NULL GROUP BY ALL
