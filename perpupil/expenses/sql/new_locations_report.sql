-- Locations with one year and label, that year being the district's latest.
WITH uses AS (
    SELECT DISTINCT e.district_id, e.u_location, e.fiscal_year, org2 FROM compensation_swap e LEFT JOIN ledger USING (ledger_id)
)
SELECT * FROM uses
QUALIFY count(*) OVER (PARTITION BY district_id, u_location) = 1 AND fiscal_year = max(fiscal_year) OVER (PARTITION BY district_id)
