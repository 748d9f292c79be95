-- All columns of the expenses after general purchases and supplies have been sorted by object.
WITH marked AS (
    SELECT *, u_object IN (600, 610, 640, 641, 642, 644, 650, 670, 734, 736) AS supply FROM rows_general_salaries
)
SELECT * REPLACE (CASE
    -- The supplies category of each grade band's instruction budget.
    WHEN supply AND subcode = 'F02' THEN 'L01'
    WHEN supply AND subcode = 'F03' THEN 'L02'
    WHEN supply AND subcode = 'F04' THEN 'L03'
    WHEN supply AND subcode = 'F05' THEN 'L04'
    WHEN subcode IS DISTINCT FROM 'F99' THEN subcode
    WHEN u_object = 345 THEN 'A07'
    WHEN u_object IN (310, 343, 344, 349, 520, 521, 522, 530, 540, 550) THEN 'A09'
    WHEN supply THEN 'L99'
    WHEN u_object IN (450, 700, 710, 720, 730, 733, 740, 750, 790) THEN 'M99'
    WHEN u_object IN (570, 630) THEN 'N01'
    WHEN u_object IN (500, 629, 680, 731, 739) OR u_object BETWEEN 620 AND 626 OR u_object::VARCHAR LIKE '4%' THEN 'O99'
    WHEN u_object BETWEEN 510 AND 518 OR u_object BETWEEN 681 AND 684 OR u_object IN (732, 735) THEN 'T01'
    ELSE subcode END AS subcode)
FROM marked
