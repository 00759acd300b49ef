-- uses: pooled_ads
SELECT ad_key,
    CASE
        WHEN count(listing_id) OVER ad = 0 THEN 'inserted'
        WHEN record_id IS NOT NULL THEN 'updated'
        ELSE 'kept'
    END AS action,
    min(fetched_at) OVER ad AS first_seen,
    url, fetched_at, transaction, location, price, area, negotiable
FROM pooled_ads
WINDOW ad AS (PARTITION BY ad_key)
QUALIFY row_number() OVER (
    ad ORDER BY fetched_at DESC, record_id DESC NULLS LAST, listing_id DESC
) = 1
