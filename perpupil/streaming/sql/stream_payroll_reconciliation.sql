-- Pay and benefits in payroll and in the ledger, side by side.
WITH paid AS (
    SELECT district_id, fiscal_year, if(u_object < 200, 'pay', 'benefit') AS kind, sum(amount)::DECIMAL(18,2) AS payroll_total
    FROM payroll_clean
    WHERE u_object BETWEEN 100 AND 299
    GROUP BY ALL
), booked AS (
    SELECT district_id, fiscal_year, if(u_object < 200, 'pay', 'benefit') AS kind, sum(total)::DECIMAL(18,2) AS ledger_total
    FROM ledger
    WHERE u_object BETWEEN 100 AND 299
    GROUP BY ALL
)
SELECT *, (ledger_total - payroll_total)::DECIMAL(18,2) AS diff FROM paid FULL JOIN booked USING (district_id, fiscal_year, kind)
