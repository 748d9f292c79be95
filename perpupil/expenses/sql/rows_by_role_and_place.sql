-- All columns of the expenses after roles, sites, transport, food and the activities fund.
WITH demoted AS (
    SELECT * REPLACE (if(subcode = 'A99', 'A08', subcode) AS subcode)
    FROM rows_by_program LEFT JOIN valid_locations USING (district_id, u_location)
), executives AS (
    SELECT * REPLACE (if(bool_or(u_object IN (111, 112, 114)) OVER w, 'A99', subcode) AS subcode)
    FROM demoted
    WINDOW w AS (PARTITION BY district_id, name, fiscal_year, u_location)
), principals AS (
    SELECT * REPLACE (if(bool_or(u_object IN (121, 122)) OVER w, 'Q99', subcode) AS subcode)
    FROM executives
    WINDOW w AS (PARTITION BY district_id, name, fiscal_year, u_location, u_program, u_function)
), placed AS (
    SELECT * REPLACE (CASE
        WHEN school LIKE '%Transportation%' AND subcode IN ('U01', 'U03', 'U04', 'U22') THEN 'T11'
        WHEN school LIKE '%Transportation%' AND subcode != 'M99' THEN 'T01'
        WHEN school LIKE '%Special Ed%' AND subcode NOT LIKE 'U%' THEN 'U01'
        WHEN school LIKE '%Maintenance%' AND subcode != 'M99' THEN 'O99'
        WHEN school_level LIKE '%Preschool%' THEN 'X99' ELSE subcode END AS subcode)
    FROM principals
), buses AS (
    SELECT * REPLACE (CASE
        WHEN fn LIKE '27%' AND subcode NOT LIKE 'U%' AND subcode NOT LIKE 'T%' THEN 'T01'
        WHEN fn LIKE '27%' AND subcode IN ('U01', 'U03', 'U04', 'U22') THEN 'T11' ELSE subcode END AS subcode)
    FROM placed
), food AS (
    SELECT * REPLACE (if(fn LIKE '31%' AND subcode != 'N99', 'N01', subcode) AS subcode) FROM buses
)
SELECT * REPLACE (if(u_fund = 21 AND subcode NOT LIKE 'E%', 'E18', subcode) AS subcode) FROM food
