-- Qualifying seats and their weight per school and category.
SELECT district_id, school_year, school_number, subcode, count(*) AS weighted_rows, sum(weight) AS weight_total
FROM seat_category_weights
GROUP BY ALL
