-- Support and administration whose function says that it serves students directly.
SELECT district_id, subcode, u_program, u_function, f_desc, count(*) AS expense_rows, sum(total)::DECIMAL(18,2) AS total
FROM rows_general_purchases
WHERE (subcode IN ('A08', 'A09', 'B99') AND (fn LIKE '1%' OR fn LIKE '22%'))
   OR (subcode IN ('A08', 'A09') AND fn LIKE '21%')
GROUP BY ALL
