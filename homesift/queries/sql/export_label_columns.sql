SELECT listing_id, pair.label AS label, last(pair.value ORDER BY place) AS label_value
FROM (
    SELECT listing_id, unnest(extra_attrs) AS pair, generate_subscripts(extra_attrs, 1) AS place
    FROM listings
)
WHERE pair.label NOT IN ('', 'listing_id')
GROUP BY 1, 2
HAVING label_value <> ''
