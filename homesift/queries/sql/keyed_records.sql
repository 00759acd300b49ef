-- Every cleaned record with its ad's identity.
-- uses: clean_listings
SELECT coalesce('code:' || code, 'url:' || url, 'record:' || record_id) AS ad_key, *
FROM clean_listings
