-- Per district, year and file: its records and the seats, and how many of each find the other.
WITH records AS (
    SELECT district_id, school_year, service AS source, student_id AS student, [school_number::VARCHAR] AS place
    FROM student_services WHERE service IN ('bus', 'meals')
    UNION ALL
    SELECT district_id, school_year, 'grades', ss_id, [if(length(core_code) = 10, '0', '') || core_code, teacher_id::VARCHAR]
    FROM course_grades
), seats AS (
    SELECT district_id, school_year, unnest(['bus', 'meals']) AS source, student_id AS student, [school_number] AS place
    FROM school_age_rows
    UNION ALL
    SELECT district_id, school_year, 'grades', ss_id, [core_code, teacher_id::VARCHAR] FROM school_age_rows
), counted AS (
    SELECT *, 'record' AS kind FROM records
    UNION ALL SELECT *, 'unmatched' FROM records ANTI JOIN seats USING (district_id, school_year, source, student, place)
    UNION ALL SELECT district_id, school_year, unnest(['bus', 'meals', 'grades']), NULL, NULL, 'listed' FROM records
    UNION ALL SELECT *, 'seat' FROM seats
    UNION ALL SELECT *, 'matched' FROM seats SEMI JOIN records USING (district_id, school_year, source, student, place)
)
SELECT district_id, school_year, source,
       count(*) FILTER (kind = 'record') AS records, count(*) FILTER (kind = 'unmatched') AS unmatched_records,
       count(*) FILTER (kind = 'seat') AS seats, count(*) FILTER (kind = 'matched') AS matched_seats
FROM counted GROUP BY ALL
