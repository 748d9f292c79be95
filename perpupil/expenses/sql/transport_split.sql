-- General transport times each filed share, rounded half to even in whole cents.
WITH transport AS (
    SELECT district_id, fiscal_year, u_location, (sum(total) * 100)::HUGEINT AS cents
    FROM subcodes_final
    WHERE subcode = 'T01'
    GROUP BY ALL
), parts AS (
    SELECT transport.*, unnest(['T01', 'T08', 'T09', 'T10', 'X99']) AS subcode,
           unnest([if(coalesce(t01, t08, t09, t10, x99) IS NULL, 1, t01), t08, t09, t10, x99]) AS share
    FROM transport LEFT JOIN district_filings USING (district_id, fiscal_year)
), products AS (
    SELECT *, cents * (share * 10000)::HUGEINT AS p FROM parts WHERE share IS NOT NULL
)
SELECT district_id, fiscal_year, u_location, subcode,
       ((sign(p) * (abs(p) // 10000 + (abs(p) % 10000 + abs(p) // 10000 % 2 > 5000)::INT))::BIGINT * 0.01)::DECIMAL(18,2) AS total
FROM products
