WITH RECURSIVE hubs AS (
    SELECT record_id, min(record_id) OVER (PARTITION BY kind, identifier) AS hub
    FROM raw_listings UNPIVOT (identifier FOR kind IN (url, code, report_code))
    WHERE identifier <> ''
),
links AS (SELECT record_id AS a, hub AS b FROM hubs UNION SELECT hub, record_id FROM hubs),
reached AS (
    SELECT record_id, record_id AS origin
    FROM raw_listings
    WHERE record_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = record_id WHERE b > origin
)
SELECT record_id, group_id, count(*) OVER members AS group_size,
    min(fetched_at) OVER members AS first_seen
FROM (SELECT record_id, min(origin) AS group_id FROM reached GROUP BY record_id)
JOIN raw_listings USING (record_id)
WINDOW members AS (PARTITION BY group_id)
