-- The district-specific categories in use, with their present label.
SELECT district_id, subcode, expense_category, count(*) AS expense_rows, sum(total)::DECIMAL(18,2) AS total
FROM expense_lines LEFT JOIN spending_categories USING (subcode)
WHERE contains(subcode, 'Z') AND subcode != 'Z99'
GROUP BY ALL
