-- uses: clean_listings, validate_listings
SELECT record_id, reject_reason, raw.code, clean.transaction, clean.price, clean.area,
    clean.price_per_sqm, clean.upload_date
FROM raw_listings AS raw
JOIN validate_listings USING (record_id)
LEFT JOIN clean_listings AS clean USING (record_id)
