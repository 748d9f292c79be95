-- Career programs by default category, and charter programs by the category that the rules gave.
SELECT district_id, 'career' AS review, u_program, p_desc, subcode, sum(total)::DECIMAL(18,2) AS total
FROM rows_with_defaults
WHERE regexp_full_match(u_program, '0*(6[0-9]{3}|7000)')
GROUP BY ALL
UNION ALL
SELECT district_id, 'charter', u_program, p_desc, rule_subcode, sum(total)::DECIMAL(18,2)
FROM rows_final
WHERE u_program IN ('5551', '5619', '5842', '5845', '5846', '5863', '5910', '7625', '7626')
GROUP BY ALL
