WITH marked AS (
    SELECT *,
        row_number() OVER in_time = 1
            OR status IS DISTINCT FROM lag(status) OVER in_time
            OR html IS DISTINCT FROM lag(html) OVER in_time AS changed
    FROM (SELECT DISTINCT * FROM page_snapshots)
    WINDOW in_time AS (PARTITION BY url ORDER BY fetched_at, crawl_id)
),
numbered AS (
    SELECT *,
        count(*) FILTER (changed) OVER (PARTITION BY url ORDER BY fetched_at, crawl_id)
            AS version_no
    FROM marked
)
SELECT url, version_no, status, min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at, count(*) AS n_fetches, length(html)::INTEGER AS html_chars
FROM numbered
GROUP BY ALL
