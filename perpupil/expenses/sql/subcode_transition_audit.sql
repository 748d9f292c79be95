-- Rows and money by default and final category.
SELECT district_id, fiscal_year, default_aspect, default_subcode, subcode AS final_subcode,
       count(*) AS expense_rows, sum(total)::DECIMAL(18,2) AS total
FROM rows_final
GROUP BY ALL
