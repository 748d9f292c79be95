-- All columns of the expenses, with the chart's descriptions and default category.
SELECT e.*, d.description AS fund_desc, p_desc, f.description AS f_desc, o.description AS o_desc,
       coalesce(p_subcode, o.subcode, f.subcode) AS subcode,
       CASE WHEN p_subcode IS NOT NULL THEN 'program' WHEN o.subcode IS NOT NULL THEN 'object'
            WHEN f.subcode IS NOT NULL THEN 'function' END AS default_aspect,
       coalesce(p_subcode, o.subcode, f.subcode) AS default_subcode, u_function::VARCHAR AS fn
FROM compensation_swap e
LEFT JOIN program_meanings USING (u_program, fiscal_year)
LEFT JOIN state_chart d ON d.sheet = 'fund' AND d.code = u_fund
LEFT JOIN state_chart f ON f.sheet = 'function' AND f.code = u_function
LEFT JOIN state_chart o ON o.sheet = 'object' AND o.code = u_object
