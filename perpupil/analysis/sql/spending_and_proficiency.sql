-- Test takers and proficient students by band of spending.
WITH takers AS (
    SELECT *, unnest(['language', 'mathematics', 'science']) AS test, unnest(levels) AS level FROM student_years
)
SELECT school_year, test, floor(spent / 2500)::BIGINT AS band, count(*) AS tested,
       count(*) FILTER (level IN (3, 4)) AS proficient, avg(spent) AS mean_spending
FROM takers
WHERE level IS NOT NULL
GROUP BY ALL
