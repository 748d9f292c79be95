-- Mean spending inside and outside each student group, by district and statewide.
WITH listed AS (
    SELECT *, unnest(['low_income', 'special_ed', 'ell', 'homeless']) AS student_group,
           unnest([is_low_income, is_special_ed, is_ell, is_homeless]) AS inside
    FROM student_years
)
SELECT district_id, school_year, student_group, count(*) FILTER (inside) AS members, count(*) FILTER (NOT inside) AS others,
       avg(spent) FILTER (inside) AS member_mean, avg(spent) FILTER (NOT inside) AS other_mean
FROM listed
GROUP BY school_year, student_group, ROLLUP (district_id)
