SELECT crawl_id, url, status, fetched_at,
    CASE WHEN path = '/category/katoikies' AND regexp_full_match(page, '[0-9]{1,9}')
        THEN nullif(page::INTEGER, 0) END AS page_no,
    coalesce(status = 200 AND html IS NOT NULL, false) AS fetched,
    length(html)::INTEGER AS html_chars
FROM (
    SELECT *,
        regexp_extract(url, '^(?:[a-zA-Z]+:)?(?://[^/?#]*)?([^?#]*)', 1) AS path,
        regexp_extract(url, '^[^?#]*[?]([^#]*)', 1) AS query,
        regexp_extract('&' || query, '&page=([^&]*)', 1) AS page
    FROM page_snapshots
)
