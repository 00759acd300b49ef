SELECT * EXCLUDE (coordinates, negotiable, extra_attrs),
    coordinates.lat AS lat, coordinates.lon AS lon, negotiable,
    coalesce(len(extra_attrs), 0)::INTEGER AS n_extra
FROM listings
