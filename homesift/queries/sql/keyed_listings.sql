-- Every stored row with its ad's identity, and its position as two columns.
SELECT coalesce('code:' || code, 'url:' || url, 'listing:' || listing_id) AS ad_key,
    * EXCLUDE (coordinates, negotiable, extra_attrs),
    coordinates.lat AS lat, coordinates.lon AS lon, negotiable
FROM listings
