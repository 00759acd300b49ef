-- uses: normalize_amounts, validate_listings
SELECT record_id, stated_price, area, price_per_sqm,
    CASE
        WHEN ratio BETWEEN 950 AND 1050 THEN 1000
        WHEN ratio BETWEEN 95 AND 105 THEN 100
        WHEN ratio BETWEEN 9.5 AND 10.5 THEN 10
        ELSE 1
    END AS factor,
    stated_price * factor AS price
FROM (
    SELECT record_id, price AS stated_price, area, price_per_sqm,
        price_per_sqm * area / nullif(price, 0) AS ratio
    FROM normalize_amounts JOIN validate_listings USING (record_id)
    WHERE accepted
)
