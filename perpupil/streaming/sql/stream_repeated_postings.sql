-- Postings equal to one that was uploaded before them.
SELECT ledger_id, district_id, total, first_value(ledger_id) OVER w AS original_id,
       batch_id = first_value(batch_id) OVER w AS same_batch
FROM ledger
WINDOW w AS (PARTITION BY district_id, fiscal_year, u_fund, u_location, u_program, u_function, u_object,
                          name, description, total, posting_date ORDER BY loaded_at, ledger_id)
QUALIFY ledger_id != original_id
