WITH ads AS (
    SELECT listing_id, location,
        nullif(regexp_replace(
            upper(strip_accents(location)), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
        ), '') AS plain_form,
        coalesce(abs(coordinates.lat) <= 90 AND abs(coordinates.lon) <= 180
            AND NOT (coordinates.lat = 0 AND coordinates.lon = 0), false) AS is_located,
        if(is_located, coordinates.lat, NULL) AS lat, if(is_located, coordinates.lon, NULL) AS lon
    FROM listings
), names AS (
    SELECT plain_form, location AS place FROM ads WHERE plain_form IS NOT NULL
    GROUP BY plain_form, location
    QUALIFY row_number() OVER (PARTITION BY plain_form ORDER BY count(*) DESC, location) = 1
), places AS (
    SELECT plain_form, place, median(lat) AS lat, median(lon) AS lon
    FROM ads JOIN names USING (plain_form) GROUP BY plain_form, place
), candidates AS (
    SELECT listing_id, place, if(a.plain_form IS NULL, 'map', 'stated') AS source,
        2 * 6371000 * asin(sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        )) AS distance_m
    FROM ads AS a JOIN places AS b ON a.plain_form = b.plain_form OR a.plain_form IS NULL
), chosen AS (
    SELECT * FROM candidates WHERE source = 'stated' OR round(distance_m) <= 5000
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY round(distance_m), place) = 1
)
SELECT listing_id, place, source, distance_m FROM ads LEFT JOIN chosen USING (listing_id)
