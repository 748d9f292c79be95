-- Every student of a school against every category that pays out there.
WITH students AS (
    SELECT DISTINCT district_id, school_year, school_number, student_id FROM class_weights
), paying AS (
    SELECT DISTINCT district_id, school_year, school_number, subcode FROM seat_shares WHERE school_share != 0 OR district_share != 0
), parts AS (
    SELECT district_id, school_year, school_number, subcode, student_id, 0 AS amount
    FROM students JOIN paying USING (district_id, school_year, school_number)
    UNION ALL
    SELECT district_id, school_year, school_number, subcode, student_id, amount
    FROM seat_shares JOIN paying USING (district_id, school_year, school_number, subcode)
)
SELECT district_id, school_year, school_number, subcode, count(*) AS students,
       max(total) AS max_amount, avg(total) AS mean_amount, median(total) AS median_amount
FROM (SELECT * EXCLUDE (amount), sum(amount) AS total FROM parts GROUP BY ALL)
GROUP BY ALL
