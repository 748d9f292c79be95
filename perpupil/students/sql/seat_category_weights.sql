-- One row per seat and category that it qualifies for. Rules are evaluated by joining tests to cells.
WITH facts AS (
    SELECT r.*, bus_eligible, meal_count, gpa_points FROM school_age_rows r JOIN student_inputs USING (row_id)
), cells AS (
    UNPIVOT (SELECT row_id AS seat, COLUMNS(*)::VARCHAR FROM facts) ON COLUMNS(* EXCLUDE (seat)) INTO NAME field VALUE text
), tests AS (
    SELECT *, count(*) OVER (PARTITION BY subcode, alt) AS needed
    FROM (SELECT subcode, weight_by, unnest(weight_rule, max_depth := 2) FROM spending_categories)
), qualified AS (
    SELECT DISTINCT seat AS row_id, subcode, weight_by
    FROM cells JOIN tests USING (field)
    WHERE CASE op
        WHEN 'filled' THEN true
        WHEN 'in' THEN list_contains(args, text)
        WHEN 'contains' THEN len([part FOR part IN args IF contains(text, part)]) > 0
        WHEN 'gt' THEN try_cast(text AS DOUBLE) > try_cast(args[1] AS DOUBLE)
        WHEN 'ge' THEN try_cast(text AS DOUBLE) >= try_cast(args[1] AS DOUBLE)
        WHEN 'lt' THEN try_cast(text AS DOUBLE) < try_cast(args[1] AS DOUBLE) END
    GROUP BY seat, subcode, weight_by, alt, needed
    HAVING count(*) = needed
)
SELECT row_id, w.district_id, w.school_year, w.school_number, w.student_id, subcode,
       CASE weight_by WHEN 'one' THEN 1 WHEN 'meal_count' THEN meal_count WHEN 'wgt' THEN if(grade_level IS NULL, NULL, wgt) END
           AS weight
FROM qualified JOIN class_weights w USING (row_id) JOIN facts USING (row_id)
WHERE weight IS NOT NULL
