-- Versions of each entity's facts per key, counted by district.
WITH keyed AS (
    SELECT district_id, 'enrolment' AS entity, school_year || '/' || school_number || '/' || student_id AS key,
           [special_ed, ell_status, low_income::VARCHAR, homeless::VARCHAR] AS facts FROM school_age_rows
    UNION SELECT district_id, 'disability', school_year || '/' || school_number || '/' || student_id,
           [disability_code_1, environment_1] FROM school_age_rows
    UNION SELECT district_id, 'act', school_year || '/' || student_id, [(act_composite + 0)::VARCHAR] FROM school_age_rows
    UNION SELECT district_id, 'ap', school_year || '/' || school_number || '/' || student_id || '/' || core_code,
           [(ap_test_score + 0)::VARCHAR] FROM school_age_rows
    UNION SELECT district_id, 'student', student_id::VARCHAR, [ss_id::VARCHAR] FROM school_age_rows
    UNION SELECT district_id, 'course', core_code, [core_short_desc, subject] FROM school_age_rows
    UNION SELECT district_id, 'school', school_number, [school] FROM school_age_rows
    UNION SELECT district_id, 'title_i', school_year || '/' || school_number,
           [title_i::VARCHAR, title_i_program] FROM school_age_rows
), counted AS (
    SELECT district_id, entity, key, count(*) AS versions FROM keyed WHERE key IS NOT NULL GROUP BY ALL
)
SELECT district_id, entity, sum(versions)::BIGINT AS distinct_rows, count(*) AS distinct_keys,
       count(*) FILTER (versions > 1) AS conflicting_keys
FROM counted
GROUP BY ALL
