-- For each unmatched teacher-year, the three unlinked employees with the nearest names, by trying all pairs.
WITH free AS (
    SELECT DISTINCT district_id, fiscal_year AS school_year, employee_id, name AS payroll_name
    FROM payroll_clean ANTI JOIN employee_teacher_links USING (district_id, fiscal_year, employee_id)
    WHERE name IS NOT NULL
), pairs AS (
    SELECT district_id, school_year, teacher_id, employee_id, payroll_name,
           replace(upper(trim(name_text, ' ')), 'ẞ', 'SS') AS one, upper(trim(payroll_name, ' ')) AS other,
           regexp_replace(one || other, '[\x00-\x7F]', '', 'g') AS accented
    FROM unmatched_teachers JOIN teacher_name_variants USING (district_id, school_year, teacher_id)
    JOIN free USING (district_id, school_year)
), distances AS (
    -- DuckDB counts bytes, so each accented letter is first replaced by a lower-case one.
    SELECT district_id, school_year, teacher_id, employee_id, payroll_name,
           min(levenshtein(translate(one, accented, 'abcdefghijklmnopqrstuvwxyz'),
                           translate(other, accented, 'abcdefghijklmnopqrstuvwxyz')))::INT AS distance
    FROM pairs GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY district_id, school_year, teacher_id ORDER BY distance, employee_id))::INT
              AS candidate_rank
FROM distances WHERE distance <= 3 QUALIFY candidate_rank <= 3
