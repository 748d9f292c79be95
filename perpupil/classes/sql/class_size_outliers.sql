-- Paid classes outside the quartile fences of their district, year and subject.
WITH classes AS (
    SELECT district_id, school_year, class_id, first(subject ORDER BY row_id) AS subject, count(DISTINCT student_id) AS students
    FROM school_age_rows
    WHERE inex_class = 1
    GROUP BY ALL
), ranged AS (
    SELECT *, quantile_cont(students::DOUBLE, 0.25) OVER w AS q1, quantile_cont(students::DOUBLE, 0.75) OVER w AS q3
    FROM classes
    WINDOW w AS (PARTITION BY district_id, school_year, subject)
)
SELECT *, if(students < q1, 'small', 'large') AS side
FROM ranged
WHERE students NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
