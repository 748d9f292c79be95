-- Codes used in one way only, in the district's latest year, ranked by money.
WITH coded AS (
    SELECT e.district_id, unnest(['program', 'object', 'function']) AS segment,
           unnest([e.u_program, e.u_object::VARCHAR, fn]) AS code, e.fiscal_year,
           unnest([p_desc, o_desc, f_desc]) AS chart_desc, unnest([program2, cat2, function2]) AS own_label, rule_subcode, e.total
    FROM rows_final e LEFT JOIN ledger USING (ledger_id)
), uses AS (
    SELECT * EXCLUDE (total), sum(total)::DECIMAL(18,2) AS total FROM coded GROUP BY ALL
), novel AS (
    SELECT * FROM uses
    QUALIFY count(*) OVER (PARTITION BY district_id, segment, code) = 1
        AND fiscal_year = max(fiscal_year) OVER (PARTITION BY district_id)
)
SELECT *, (rank() OVER (PARTITION BY district_id, segment ORDER BY total DESC))::INT AS total_rank FROM novel
