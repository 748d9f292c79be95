-- Every spelling against every employee's name. Two texts are one edit apart if, after the first
-- place where they differ, they go on alike with one character replaced, dropped or swapped.
WITH employees AS (
    SELECT DISTINCT district_id, fiscal_year AS school_year, employee_id, name AS b FROM payroll_clean
), compared AS (
    SELECT *, name_text AS a,
           [i FOR i IN range(1, length(b) + 2) IF substr(name_text, i, 1) != substr(b, i, 1)][1] AS k
    FROM teacher_name_variants JOIN employees USING (district_id, school_year)
    WHERE abs(length(name_text) - length(b)) <= 1
), hits AS (
    SELECT *, CASE WHEN a = b THEN variant ELSE variant + 13 END AS pass
    FROM compared
    WHERE a = b OR substr(a, k + 1) = substr(b, k + 1) OR substr(a, k + 1) = substr(b, k) OR substr(a, k) = substr(b, k + 1)
       OR substr(a, k) = substr(b, k + 1, 1) || substr(b, k, 1) || substr(b, k + 2)
    QUALIFY pass = min(pass) OVER (
        PARTITION BY district_id, school_year, teacher_id, first_name, middle_name, last_name, maiden_name)
)
SELECT district_id, school_year, teacher_id, employee_id, min(pass) AS match_pass, b AS payroll_name FROM hits GROUP BY ALL
