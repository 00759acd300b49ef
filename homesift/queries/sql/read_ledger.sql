-- uses: ledger_lines
SELECT url, count(*) AS n_lines FROM ledger_lines GROUP BY url
