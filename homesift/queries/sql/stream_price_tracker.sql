-- uses: keyed_records
SELECT ad_key,
    first(price ORDER BY fetched_at, record_id) AS first_price,
    last(price ORDER BY fetched_at, record_id) AS current_price,
    min(price) AS lowest_price,
    max(fetched_at) AS last_seen,
    count(*) AS n_records,
    count(*) FILTER (price < price_before) AS n_cuts,
    count(*) FILTER (price > price_before) AS n_rises
FROM (
    SELECT *, lag(price) OVER (PARTITION BY ad_key ORDER BY fetched_at, record_id) AS price_before
    FROM keyed_records
)
GROUP BY ad_key
