WITH stripped AS (
    SELECT *, regexp_replace(log_text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS line
    FROM log_lines
),
readable AS (
    SELECT line_id, pref,
        try_strptime(line[:16], '%d-%m-%Y %H:%M') AS logged_at,
        contains(line, 'Got') AS is_start,
        split_part(line, ' ', 5)::BIGINT AS n
    FROM stripped
    WHERE regexp_full_match(line[:19], '\d\d-\d\d-\d{4} \d\d:\d\d : ')
        AND regexp_full_match(line[20:], '(Got \d{1,18} new urls|Scraped \d{1,18} entities)[.]')
        AND year(logged_at) > 0
)
SELECT line_id, pref, logged_at AS started_at, n AS new_urls,
    NOT lead(is_start, 1, true) OVER log AS finished,
    if(NOT lead(is_start) OVER log, lead(logged_at) OVER log, NULL) AS finished_at,
    if(NOT lead(is_start) OVER log, lead(n) OVER log, NULL) AS accepted
FROM readable
WINDOW log AS (PARTITION BY pref ORDER BY line_id)
QUALIFY is_start
