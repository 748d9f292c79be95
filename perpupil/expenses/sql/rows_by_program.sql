-- All columns of the expenses after program ranges, career courses and the district's own chart.
WITH ranged AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(u_program, '0*(2[2-9]|3[0-5])[0-9]{2}') THEN 'F99'
                           WHEN regexp_full_match(u_program, '0*36[0-9]{2}') THEN 'E18' ELSE subcode END AS subcode)
    FROM rows_with_defaults
), careers AS (
    SELECT * REPLACE (if(subcode NOT LIKE '%C%' AND regexp_matches(u_program, '^6[0-8]'),
        if(fiscal_year < 2020, ['C09', 'C10', 'C13', 'C11', 'C12', 'C13', 'C14', 'C15', 'C16'],
                               ['C09', 'C10', 'C12', 'C11', 'C15', 'C13', 'C16', 'C15', 'C16'])[u_program[2]::INT + 1],
        subcode) AS subcode),
        count(*) FILTER (default_aspect = 'program') OVER (PARTITION BY district_id, u_program) > 0 AS standard
    FROM ranged
), own AS (
    SELECT district_id, program AS u_program, true AS listed,
           last(subcode ORDER BY row_no) FILTER (subcode IS NOT NULL) AS own_subcode,
           lower(last(description ORDER BY subcode IS NULL, row_no)) AS text
    FROM program_rows
    WHERE sheet = 'district_program'
    GROUP BY district_id, program
), titled AS (
    SELECT *, array_to_string([upper(word[1]) || word[2:] FOR word IN regexp_extract_all(text, '[^ -]*[ -]?')], '') AS own_desc
    FROM own
)
SELECT careers.* REPLACE (if(listed AND NOT standard, coalesce(own_subcode, subcode), subcode) AS subcode,
                          if(listed AND NOT standard, own_desc, p_desc) AS p_desc)
FROM careers LEFT JOIN titled USING (district_id, u_program)
