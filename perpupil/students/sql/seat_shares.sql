-- One row per seat and category that it qualifies for, with its share of the school and the district pool.
SELECT w.* EXCLUDE (weight),
       coalesce(s.money * weight / nullif(sum(weight) OVER school, 0), 0) AS school_share,
       coalesce(d.money * weight / nullif(sum(weight) OVER district, 0), 0) AS district_share,
       school_share + district_share AS amount
FROM seat_category_weights w
LEFT JOIN money_pools s USING (district_id, school_year, school_number, subcode)
LEFT JOIN (SELECT * FROM money_pools WHERE school_number IS NULL) d USING (district_id, school_year, subcode)
WINDOW school AS (PARTITION BY w.district_id, w.school_year, w.school_number, w.subcode),
       district AS (PARTITION BY w.district_id, w.school_year, w.subcode)
