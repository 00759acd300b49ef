-- The first stored row of each ad.
-- uses: keyed_listings
SELECT *,
    count(*) OVER (PARTITION BY ad_key) AS n_rows,
    abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0) AS is_located
FROM keyed_listings
QUALIFY listing_id = min(listing_id) OVER (PARTITION BY ad_key)
