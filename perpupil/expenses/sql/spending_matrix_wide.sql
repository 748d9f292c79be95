-- The matrix with every subcode of the district at each of its locations.
WITH grid AS (
    SELECT *
    FROM (SELECT DISTINCT district_id, fiscal_year, u_location FROM expense_allocation_job)
    JOIN (SELECT DISTINCT district_id, subcode FROM expense_allocation_job) USING (district_id)
)
SELECT g.district_id, g.fiscal_year, g.u_location, list(g.subcode ORDER BY g.subcode) AS subcodes,
       list(coalesce(total, 0)::DECIMAL(18,2) ORDER BY g.subcode) AS totals
FROM grid g
LEFT JOIN expense_allocation_job m ON m.district_id = g.district_id AND m.fiscal_year = g.fiscal_year
     AND m.u_location IS NOT DISTINCT FROM g.u_location AND m.subcode = g.subcode
GROUP BY ALL
