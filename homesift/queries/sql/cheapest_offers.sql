-- uses: priced_ads
SELECT listing_id, transaction, location, type,
    row_number() OVER (
        PARTITION BY transaction, location, type ORDER BY unit_price, fetched_at DESC, listing_id
    )::INTEGER AS offer_rank,
    price, area, unit_price
FROM priced_ads
WHERE location IS NOT NULL AND type IS NOT NULL
QUALIFY offer_rank <= 5
