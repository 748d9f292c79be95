-- Postings with and without a usable account, per upload.
WITH judged AS (
    SELECT *, coalesce(u_fund IS NOT NULL AND u_function IS NOT NULL AND u_object IS NOT NULL
                       AND regexp_full_match(u_location, '[0-9]{3}') AND regexp_full_match(u_program, '[0-9]{4}'), false) AS usable
    FROM ledger
)
SELECT district_id, batch_id,
       count(*) FILTER (usable) AS accepted_rows, sum(if(usable, total, 0))::DECIMAL(18,2) AS accepted_total,
       count(*) FILTER (NOT usable) AS rejected_rows, sum(if(usable, 0, total))::DECIMAL(18,2) AS rejected_total
FROM judged
GROUP BY ALL
