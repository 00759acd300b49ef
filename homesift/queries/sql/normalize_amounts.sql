WITH texts AS (
    SELECT *,
        [
            trim(replace(price, 'Συζητήσιμη', ''), '(),.€ ' || chr(10)),
            split_part(area, '-', 1),
            split_part(area, '-', 2),
            price_per_sqm
        ] AS written
    FROM raw_listings
),
plain AS (
    SELECT *,
        [
            replace(replace(
                regexp_replace(t, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'),
                '.', ''), ',', '.')
            FOR t IN written
        ] AS dotted
    FROM texts
),
numbers AS (
    SELECT *,
        [
            if(regexp_full_match(t, '[+-]?[0-9]+([.][0-9]+)?'), try_cast(t AS DOUBLE), NULL)
            FOR t IN dotted
        ] AS n
    FROM plain
),
sized AS (SELECT *, if(contains(area, '-'), (n[2] + n[3]) / 2, n[2]) AS sqm FROM numbers)
SELECT record_id,
    coalesce(contains(price, 'Συζητήσιμη'), false) AS negotiable,
    n[1] AS price,
    sqm AS area,
    if(price_per_sqm IS NULL, n[1] / nullif(sqm, 0), n[4]) AS price_per_sqm
FROM sized
