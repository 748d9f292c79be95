-- Each rostered teacher's licensed names in the thirteen payroll layouts.
WITH records AS (
    SELECT DISTINCT district_id, person_id AS teacher_id, first_name AS f, middle_name AS m, last_name AS l, maiden_name AS d
    FROM licences
), spelled AS (
    SELECT *, unnest(range(1, 14))::INT AS variant, unnest([
        l || ', ' || f, l || ', ' || f || ' ' || m, l || ', ' || f || ' ' || left(m, 1),
        d || ', ' || f, d || ', ' || f || ' ' || m, d || ', ' || f || ' ' || left(m, 1),
        l || '-' || d || ', ' || f, d || '-' || l || ', ' || f,
        f || ' ' || l, f || ' ' || m || ' ' || l, f || ' ' || left(m, 1) || ' ' || l,
        l || ', ' || m, l || ', ' || left(f, 5)]) AS name_text
    FROM teacher_roster JOIN records USING (district_id, teacher_id)
)
SELECT district_id, school_year, teacher_id, f AS first_name, m AS middle_name, l AS last_name, d AS maiden_name,
       variant, name_text
FROM spelled
WHERE name_text IS NOT NULL AND NOT (variant BETWEEN 4 AND 8 AND d = '') AND NOT (variant BETWEEN 10 AND 12 AND m = '')
