-- Upkeep at district-level sites other than maintenance yards.
SELECT district_id, u_location, coalesce(school, '') AS school, sum(total)::DECIMAL(18,2) AS total
FROM rows_administration
WHERE subcode = 'O99' AND school_level = 'District' AND coalesce(school, '') NOT LIKE '%Maintenance%'
GROUP BY ALL
