-- All columns of the expenses after general instruction has been sorted by function and salary.
WITH sorted AS (
    SELECT * REPLACE (CASE
        WHEN subcode IS DISTINCT FROM 'F99' THEN subcode
        WHEN fn[:2] IN ('23', '25') THEN 'A08' WHEN fn LIKE '21%' THEN 'B99' WHEN fn LIKE '24%' THEN 'Q99'
        WHEN fn LIKE '26%' THEN 'O99' WHEN fn LIKE '4%' THEN 'M99' ELSE subcode END AS subcode)
    FROM rows_by_role_and_place
), gathered AS (
    SELECT *, list(DISTINCT u_object) FILTER (subcode = 'F99') OVER w AS objects
    FROM sorted
    WINDOW w AS (PARTITION BY district_id, name, fiscal_year, u_location, u_program, u_function)
)
SELECT * REPLACE (CASE
    WHEN objects && [100, 110, 113, 115, 150, 151, 152] THEN 'A08'
    WHEN objects && [144] THEN 'B05'
    WHEN objects && [141, 142, 143] THEN 'B99'
    WHEN objects && [195] THEN 'E01'
    WHEN objects && [191] THEN 'N01'
    WHEN objects && [180, 181, 182] THEN 'O99'
    WHEN objects && [120] THEN 'Q99'
    WHEN objects && [170, 171, 172, 173, 174, 175] THEN 'T01' ELSE subcode END AS subcode)
FROM gathered
