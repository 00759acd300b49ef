SELECT record_id,
    coalesce(named.replacement::DOUBLE, try_cast(regexp_extract(replace(floor, 'ος', ''),
        '^[\t-\r\x{85}\p{Z}]*([+-]?[0-9]+(?:[.][0-9]+)?)[\t-\r\x{85}\p{Z}]*$', 1)
        AS DOUBLE)) AS floor,
    try_cast(regexp_extract(bedrooms,
        '^[\t-\r\x{85}\p{Z}]*([+-]?[0-9]+)[\t-\r\x{85}\p{Z}]*$', 1) AS INTEGER) AS bedrooms,
    try_cast(regexp_extract(bathrooms,
        '^[\t-\r\x{85}\p{Z}]*([+-]?[0-9]+)[\t-\r\x{85}\p{Z}]*$', 1) AS INTEGER) AS bathrooms
FROM raw_listings
LEFT JOIN vocabulary AS named ON named.field = 'floor' AND named.term = floor
