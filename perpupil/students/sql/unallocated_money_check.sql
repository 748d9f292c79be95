-- Pools with a rule whose money differs from the sum of the seats' shares.
WITH received AS (
    SELECT district_id, school_year, school_number, subcode, sum(school_share) AS total FROM seat_shares GROUP BY ALL
    UNION ALL
    SELECT district_id, school_year, NULL, subcode, sum(district_share) FROM seat_shares GROUP BY ALL
)
SELECT p.district_id, p.school_year, if(p.school_number IS NULL, 'district', 'school') AS scope, p.school_number, p.subcode,
       money, round_even(money::DOUBLE - coalesce(total, 0), 0)::BIGINT AS gap
FROM money_pools p
JOIN years_taught USING (district_id)
JOIN spending_categories USING (subcode)
LEFT JOIN received r ON r.district_id = p.district_id AND r.school_year = p.school_year
     AND r.school_number IS NOT DISTINCT FROM p.school_number AND r.subcode = p.subcode
WHERE p.school_year BETWEEN first_year AND last_year AND len(weight_rule) > 0 AND gap != 0
