-- uses: ledger_lines
SELECT DISTINCT url FROM ledger_lines
