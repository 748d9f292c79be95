-- Seats that stand more than once.
SELECT district_id, school_year, school_number, student_id, class_id,
       count(*) AS copies, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM class_file
GROUP BY ALL
HAVING count(*) > 1
