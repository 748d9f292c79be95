-- All rows of the chart, with the code as the ledger writes programs.
SELECT *, repeat('0', greatest(4 - length(code::VARCHAR), 0)) || code AS program FROM account_chart
