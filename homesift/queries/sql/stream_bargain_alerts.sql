-- uses: priced_ads, clean_listings
SELECT record_id, code, transaction, location, price / area AS unit_price, benchmark,
    price / area / benchmark AS price_ratio
FROM clean_listings
JOIN (
    SELECT transaction, location, median(unit_price) AS benchmark
    FROM priced_ads
    GROUP BY transaction, location
    HAVING count(*) >= 10
) USING (transaction, location)
WHERE price > 0 AND area > 0 AND price / area < 0.75 * benchmark
