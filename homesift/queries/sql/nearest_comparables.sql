-- uses: priced_ads
WITH distances AS (
    SELECT a.listing_id, b.listing_id AS comparable_id, b.unit_price AS comparable_unit_price,
        2 * 6371000 * asin(sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        )) AS distance_m
    FROM priced_ads AS a JOIN priced_ads AS b USING (transaction, type)
    WHERE a.is_located AND b.is_located AND a.listing_id <> b.listing_id AND abs(a.lat - b.lat) < 1
)
SELECT listing_id,
    row_number() OVER (PARTITION BY listing_id ORDER BY round(distance_m), comparable_id)::INTEGER
        AS comparable_rank,
    comparable_id, distance_m, comparable_unit_price
FROM distances
WHERE distance_m <= 1000
QUALIFY comparable_rank <= 5
