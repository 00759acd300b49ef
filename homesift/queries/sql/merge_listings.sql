-- uses: pooled_ads
SELECT ad_key, listing_id, run_id, record_id, * EXCLUDE (ad_key, listing_id, run_id, record_id)
FROM pooled_ads
QUALIFY row_number() OVER (PARTITION BY ad_key ORDER BY listing_id NULLS LAST, record_id) = 1
