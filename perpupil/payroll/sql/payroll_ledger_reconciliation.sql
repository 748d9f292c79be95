-- Payroll against the ledger. The percentage is rounded half to even in whole hundredths.
WITH cents AS (
    SELECT *, abs(diff * 100)::HUGEINT * 10000 AS n, nullif(abs(ledger_total * 100)::HUGEINT, 0) AS d
    FROM stream_payroll_reconciliation
    WHERE payroll_total IS NOT NULL
)
SELECT district_id, fiscal_year, kind, unnest(['payroll', 'expense']) AS source,
       unnest([payroll_total, ledger_total]) AS total, diff,
       ((-sign(diff) * sign(ledger_total) * (n // d + (2 * (n % d) + n // d % 2 > d)::INT))::BIGINT * 0.01)::DECIMAL(18,2)
           AS percent_diff
FROM cents
