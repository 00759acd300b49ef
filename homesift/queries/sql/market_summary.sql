-- uses: priced_ads
SELECT (3 - grouping(location) - grouping(type))::INTEGER AS level, transaction, location, type,
    count(*) AS n_ads, median(price) AS median_price, median(area) AS median_area,
    median(unit_price) AS median_unit_price, avg(negotiable::INTEGER) AS negotiable_share
FROM priced_ads
GROUP BY transaction, ROLLUP (location, type)
