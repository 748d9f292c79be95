-- The first use of each account code in each district.
WITH uses AS (
    SELECT *, unnest(['fund', 'program', 'function', 'object']) AS segment,
           unnest([u_fund::VARCHAR, u_program, u_function::VARCHAR, u_object::VARCHAR]) AS code
    FROM ledger
)
SELECT district_id, segment, code, min(loaded_at) AS first_loaded_at,
       first(ledger_id ORDER BY loaded_at, ledger_id) AS first_ledger_id, count(*) AS postings,
       EXISTS (SELECT 1 FROM state_chart c
               WHERE c.sheet = u.segment AND if(c.sheet = 'program', c.program, c.code::VARCHAR) = u.code) AS in_chart
FROM uses u
WHERE code IS NOT NULL
GROUP BY district_id, segment, code
