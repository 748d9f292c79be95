-- Every class row with bus eligibility, meal count and course mark.
WITH served AS (
    SELECT district_id, school_year, student_id, school_number::VARCHAR AS school_number,
           max(eligibility) FILTER (service = 'bus') AS bus_eligible, max(meal_count) FILTER (service = 'meals') AS meal_count
    FROM student_services
    GROUP BY ALL
), marks AS (
    SELECT district_id, school_year, ss_id, if(length(core_code) = 10, '0', '') || core_code AS core_code, teacher_id,
           avg(gpa_points) AS points
    FROM course_grades
    GROUP BY ALL
)
SELECT row_id, r.district_id, r.school_year, r.student_id, bus_eligible, meal_count, coalesce(points, gpa) AS gpa_points
FROM class_file r
LEFT JOIN served USING (district_id, school_year, student_id, school_number)
LEFT JOIN marks m ON m.district_id = r.district_id AND m.school_year = r.school_year AND m.ss_id = r.ss_id
     AND m.core_code IS NOT DISTINCT FROM r.core_code AND m.teacher_id IS NOT DISTINCT FROM r.teacher_id
