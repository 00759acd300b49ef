-- The distinct ads that have a usable price and area.
-- uses: distinct_ads
SELECT *, price / area AS unit_price
FROM distinct_ads
WHERE price > 0 AND area > 0 AND isfinite(price) AND isfinite(area)
