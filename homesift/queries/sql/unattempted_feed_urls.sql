-- uses: ledger_lines
SELECT url, count(*) AS n_records, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM raw_listings ANTI JOIN ledger_lines USING (url)
WHERE url IS NOT NULL
GROUP BY url
