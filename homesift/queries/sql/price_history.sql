-- uses: pooled_ads
WITH placed AS (
    SELECT ad_key, fetched_at, price,
        row_number() OVER in_time AS place,
        price IS DISTINCT FROM lag(price) OVER in_time AS changed
    FROM pooled_ads
    WINDOW in_time AS (PARTITION BY ad_key ORDER BY fetched_at, listing_id NULLS LAST, record_id)
),
periods AS (
    SELECT ad_key, period_no, price, min(fetched_at) AS valid_from, count(*) AS n_observations
    FROM (
        SELECT *, count(*) FILTER (changed) OVER (PARTITION BY ad_key ORDER BY place) AS period_no
        FROM placed
    )
    GROUP BY ALL
)
SELECT ad_key, period_no, price, lag(price) OVER in_turn AS previous_price, valid_from,
    lead(valid_from) OVER in_turn AS valid_to, n_observations
FROM periods
WINDOW in_turn AS (PARTITION BY ad_key ORDER BY period_no)
