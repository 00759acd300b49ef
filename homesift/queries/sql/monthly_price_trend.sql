-- uses: priced_ads
WITH ads AS (
    SELECT transaction, location, unit_price,
        date_trunc('month', coalesce(upload_date, fetched_at::DATE))::DATE AS month_start
    FROM priced_ads
    WHERE location IS NOT NULL
),
months AS (
    SELECT transaction, location, month_start, count(*) AS n_ads,
        median(unit_price) AS median_unit_price
    FROM ads
    GROUP BY ALL
)
SELECT months.*,
    median(unit_price)
        FILTER (date_diff('month', ads.month_start, months.month_start) BETWEEN 0 AND 2)
        AS median_3_months,
    any_value(median_unit_price) / median(unit_price)
        FILTER (date_diff('month', ads.month_start, months.month_start) = 12) AS year_ratio
FROM months JOIN ads USING (transaction, location)
GROUP BY ALL
