-- Each seat with its student's most frequent school of the year, and the levels of both schools.
WITH homes AS (
    SELECT district_id, school_year, student_id, school_number, first(school ORDER BY row_id) AS name
    FROM school_age_rows
    GROUP BY district_id, school_year, student_id, school_number
    QUALIFY row_number() OVER (PARTITION BY district_id, school_year, student_id ORDER BY count(*) DESC, min(row_id)) = 1
)
SELECT r.row_id, r.district_id, r.school_year, r.student_id, r.school_number, a.school_level AS school_type,
       h.school_number AS home_school, h.name AS home_school_name, b.school_level AS home_school_type
FROM school_age_rows r
JOIN homes h ON h.district_id = r.district_id AND h.school_year = r.school_year AND h.student_id IS NOT DISTINCT FROM r.student_id
LEFT JOIN valid_locations a ON a.district_id = r.district_id AND a.u_location = r.school_number
LEFT JOIN valid_locations b ON b.district_id = r.district_id AND b.u_location = h.school_number
