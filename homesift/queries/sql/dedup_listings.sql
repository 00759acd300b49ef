-- uses: distinct_ads
SELECT ad_key, listing_id, code, url, fetched_at, transaction, price, area, n_rows FROM distinct_ads
