WITH split AS (
    SELECT *,
        regexp_extract_all(replace(upload_date, ',', ''), '[^\t-\r\x{85}\p{Z}]+') AS words,
        string_split(available_date, '/') AS pieces
    FROM raw_listings
),
stated AS (
    SELECT record_id, 'upload' AS kind, if(len(words) IN (3, 4), words[-3:], NULL) AS parts
    FROM split
    UNION ALL
    SELECT record_id, 'available',
        CASE len(pieces)
            WHEN 3 THEN pieces WHEN 2 THEN ['1'] || pieces WHEN 1 THEN ['1', 'Jan'] || pieces
        END
    FROM split
    UNION ALL
    SELECT record_id, 'built', ['1', 'Jan', regexp_replace(construction_year, '[^0-9.-]', '', 'g')]
    FROM split
    UNION ALL
    SELECT record_id, 'renewed', ['1', 'Jan', regexp_replace(renovation_year, '[^0-9.-]', '', 'g')]
    FROM split
),
dated AS (
    SELECT record_id, kind,
        parts[1] || '/' || coalesce(months.replacement, parts[2]) || '/' || parts[3] AS english,
        CASE WHEN regexp_full_match(english, '[0-9]{1,2}/[a-zA-Z]{3}/[0-9]{4}')
            AND parts[3] <> '0000' THEN try_strptime(english, '%d/%b/%Y')::DATE END AS day
    FROM stated
    LEFT JOIN vocabulary AS months ON months.field = 'month' AND months.term = parts[2]
)
SELECT record_id,
    if(contains(raw.upload_date, 'σήμερα'), fetched_at::DATE, max(day) FILTER (kind = 'upload'))
        AS upload_date,
    max(day) FILTER (kind = 'available') AS available_date,
    max(day) FILTER (kind = 'built') AS construction_year,
    max(day) FILTER (kind = 'renewed') AS renovation_year
FROM dated JOIN raw_listings AS raw USING (record_id)
GROUP BY record_id, raw.upload_date, fetched_at
