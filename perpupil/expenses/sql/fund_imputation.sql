-- Adjustment rows for minor funds that the ledger largely misses.
WITH checks AS (
    SELECT district_id, fiscal_year, debt, unnest(fund_checks, recursive := true),
           repeat('0', greatest(3 - length(district_location), 0)) || district_location AS u_location
    FROM district_filings JOIN districts USING (district_id)
), missed AS (
    SELECT *, fund_name = 'Debt Services Fund' AND coalesce(len(debt), 0) > 0 AS itemised,
           CASE WHEN fund_name IN ('Student Activities Fund', 'Student Activity Fund') THEN 'E18'
                WHEN fund_name IN ('Non K-12 Programs', 'Tax Increment Financing Fund') THEN 'X99'
                WHEN fund_name = 'School Food Services Fund' THEN 'N01' END AS subcode
    FROM checks
    WHERE abs(percent_diff) > 50
), items AS (
    SELECT *, unnest(debt) AS item FROM missed WHERE itemised
)
SELECT district_id, fiscal_year, u_fund, fund_name AS fund_desc, u_location, subcode,
       coalesce(difference, 0)::DECIMAL(18,2) AS total
FROM missed
WHERE NOT itemised AND (subcode IS NOT NULL OR fund_name = 'Debt Services Fund')
UNION ALL
SELECT district_id, fiscal_year, u_fund, 'Debt Service Fund', u_location, item.subcode,
       (coalesce(item.total, 0) - (
           SELECT coalesce(sum(e.total), 0) FROM subcodes_final e
           WHERE e.u_fund = 31 AND e.district_id = i.district_id AND e.fiscal_year = i.fiscal_year
             AND e.subcode IS NOT DISTINCT FROM i.item.subcode))::DECIMAL(18,2)
FROM items i
