-- The ledger's purchases, fully joined to payroll on everything that describes a transaction.
WITH purchases AS (
    SELECT ledger_id, struct_pack(district_id, fiscal_year, u_fund, u_location, u_program, u_function, u_object,
                                  name, description, total) AS facts
    FROM ledger
    WHERE u_object NOT BETWEEN 100 AND 299
), pay AS (
    SELECT line_id, incourse, struct_pack(district_id, fiscal_year, u_fund, u_location, u_program, u_function, u_object,
                                          name, description, total) AS facts
    FROM payroll_final_incourse
)
SELECT ledger_id, line_id, unnest(coalesce(purchases.facts, pay.facts)), incourse
FROM purchases FULL JOIN pay ON purchases.facts IS NOT DISTINCT FROM pay.facts
