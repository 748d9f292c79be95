-- The ledger's purchases with the category that the chart gives them, if any.
SELECT l.*, coalesce(p_subcode, o.subcode, f.subcode) AS subcode
FROM ledger l
LEFT JOIN program_meanings USING (u_program, fiscal_year)
LEFT JOIN state_chart o ON o.sheet = 'object' AND o.code = u_object
LEFT JOIN state_chart f ON f.sheet = 'function' AND f.code = u_function
WHERE u_object NOT BETWEEN 100 AND 299
