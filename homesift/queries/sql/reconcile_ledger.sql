-- uses: ledger_lines
SELECT url,
    CASE
        WHEN logged.url IS NULL THEN 'not_in_ledger'
        WHEN stored.url IS NULL AND n_accepted > 0 THEN 'no_listing'
        WHEN stored.url IS NOT NULL AND n_accepted = 0 AND n_outcomes > 0 THEN 'marked_rejected'
    END AS issue,
    coalesce(stored.n, 0) AS n_listings,
    coalesce(logged.n, 0) AS n_ledger_rows,
    greatest(stored.run_id, logged.run_id) AS last_run_id
FROM (
    SELECT url, count(*) AS n, max(run_id) AS run_id
    FROM listings
    WHERE url IS NOT NULL
    GROUP BY url
) AS stored
FULL JOIN (
    SELECT url, count(*) AS n, max(run_id) AS run_id, count(outcome) AS n_outcomes,
        count(*) FILTER (outcome = 'accepted') AS n_accepted
    FROM ledger_lines
    GROUP BY url
) AS logged USING (url)
WHERE issue IS NOT NULL
