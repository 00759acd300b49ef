-- The ledger's non-empty lines, stripped of white space.
SELECT *
FROM (
    SELECT regexp_replace(url, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS url,
        outcome, run_id
    FROM url_ledger
)
WHERE url <> ''
