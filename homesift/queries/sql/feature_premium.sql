-- uses: priced_ads
WITH ads AS (
    SELECT listing_id, transaction, other,
        unit_price / median(unit_price) OVER (PARTITION BY transaction, location) AS relative_price,
        count(*) OVER (PARTITION BY transaction) AS n_all
    FROM priced_ads
    WHERE location IS NOT NULL
),
features AS (
    SELECT DISTINCT listing_id, transaction, relative_price, n_all,
        regexp_replace(piece, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS feature
    FROM (SELECT *, unnest(string_split(other, ',')) AS piece FROM ads)
)
SELECT transaction, feature, count(*) AS n_ads, count(*) / any_value(n_all) AS share,
    median(relative_price) AS median_relative_price
FROM features
WHERE feature <> ''
GROUP BY transaction, feature
