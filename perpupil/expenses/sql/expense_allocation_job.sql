-- The spending matrix: all money but teacher pay, with general transport split by purpose.
WITH parts AS (
    SELECT district_id, fiscal_year, u_location, subcode, total FROM subcodes_final WHERE subcode IS DISTINCT FROM 'T01'
    UNION ALL SELECT district_id, fiscal_year, u_location, subcode, total FROM fund_imputation
    UNION ALL SELECT district_id, fiscal_year, u_location, subcode, total FROM transport_split
)
SELECT district_id, fiscal_year, u_location, coalesce(subcode, 'Z99') AS subcode, sum(total)::DECIMAL(18,2) AS total
FROM parts
WHERE subcode IS DISTINCT FROM 'P99'
GROUP BY ALL
