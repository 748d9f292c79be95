-- All columns of the expenses after every rule.
WITH upkeep AS (
    SELECT * REPLACE (CASE WHEN subcode = 'O99' AND row_no IS NULL THEN NULL
                           WHEN subcode = 'O99' AND school_level = 'District' AND school LIKE '%District%' THEN 'O05'
                           ELSE subcode END AS subcode)
    FROM rows_administration
), capital AS (
    SELECT * REPLACE (CASE WHEN u_object = 830 THEN 'D99'
                           WHEN u_object BETWEEN 700 AND 799 OR u_function BETWEEN 4000 AND 4999 THEN 'M99'
                           ELSE subcode END AS subcode)
    FROM upkeep
), ruled AS (
    SELECT * EXCLUDE (subcode),
           if(u_fund IN (23, 26) OR fn LIKE '33%' OR subcode IN ('G14', 'U02', 'U12', 'U15', 'U23'), 'X99', subcode) AS rule_subcode
    FROM capital
)
SELECT *, if(incourse = 1, 'P99', rule_subcode) AS subcode FROM ruled
