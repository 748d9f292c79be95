-- All columns of the expenses after support and administration have been checked.
WITH support AS (
    SELECT * REPLACE (if(subcode = 'B99' AND (fn LIKE '1%' OR fn LIKE '22%'), 'F99', subcode) AS subcode)
    FROM rows_general_purchases
), kinds AS (
    SELECT * REPLACE (CASE WHEN subcode = 'A08' AND u_object NOT BETWEEN 100 AND 299 THEN 'A09'
                           WHEN subcode = 'A09' AND u_object BETWEEN 100 AND 299 THEN 'A08' ELSE subcode END AS subcode)
    FROM support
)
SELECT * REPLACE (if(subcode IN ('A08', 'A09'),
    CASE WHEN fn LIKE '24%' THEN 'Q99' WHEN fn LIKE '26%' THEN 'O99' WHEN fn LIKE '4%' THEN 'M99' ELSE subcode END,
    subcode) AS subcode)
FROM kinds
