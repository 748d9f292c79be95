-- District programs in use whose category differs from the state's, with their ledger rows.
SELECT d.row_no, d.district_id, d.program AS u_program, d.subcode AS district_subcode, s.subcode AS state_subcode,
       count(ledger_id) AS ledger_rows, coalesce(sum(total), 0)::DECIMAL(18,2) AS total
FROM program_rows d
JOIN state_chart s ON s.sheet = 'program' AND s.code = d.code AND s.subcode != d.subcode
LEFT JOIN ledger l ON l.district_id = d.district_id AND l.u_program = d.program
WHERE d.sheet = 'district_program' AND d.in_expense = 1
GROUP BY ALL
