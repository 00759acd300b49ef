-- uses: scan_pages
SELECT date_trunc('hour', fetched_at) AS hour_start,
    if(page_no IS NULL, 'ad', 'index') AS page_kind,
    count(*) AS n_fetches,
    count(*) FILTER (fetched) AS n_ok,
    count(*) FILTER (status IN (404, 410)) AS n_gone,
    count(*) FILTER (status = 429) AS n_throttled,
    count(*) FILTER (status BETWEEN 500 AND 599) AS n_server_error,
    n_fetches - n_ok - n_gone - n_throttled - n_server_error AS n_other
FROM (SELECT DISTINCT * FROM scan_pages)
GROUP BY 1, 2
