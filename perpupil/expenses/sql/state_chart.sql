-- The last row for each code of the state's sheets, with the code also as the ledger writes programs.
SELECT sheet, code, repeat('0', greatest(4 - length(code::VARCHAR), 0)) || code AS program, description, subcode, pay_type
FROM account_chart
QUALIFY row_no = max(row_no) OVER (PARTITION BY sheet, code)
