-- uses: distinct_ads
WITH homes AS (SELECT * FROM distinct_ads WHERE is_located AND area > 0 AND isfinite(area)),
alike AS (
    SELECT a.listing_id AS first_id, b.listing_id AS second_id,
        2 * 6371000 * asin(sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        )) AS distance_m,
        a.price AS first_price, b.price AS second_price
    FROM homes AS a JOIN homes AS b
        ON a.transaction = b.transaction
        AND a.type IS NOT DISTINCT FROM b.type
        AND a.floor IS NOT DISTINCT FROM b.floor
    WHERE a.listing_id < b.listing_id AND abs(a.area - b.area) <= 1 AND abs(a.lat - b.lat) < 1
)
SELECT * FROM alike WHERE distance_m <= 50
