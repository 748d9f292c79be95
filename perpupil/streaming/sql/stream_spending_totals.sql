-- Purchases by location and default category.
SELECT district_id, fiscal_year, u_location, coalesce(subcode, 'Z99') AS subcode, count(*) AS postings,
       sum(total)::DECIMAL(18,2) AS total, max(loaded_at) AS last_loaded_at
FROM purchases_with_defaults
GROUP BY ALL
