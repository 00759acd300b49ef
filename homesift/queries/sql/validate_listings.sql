-- uses: normalize_amounts
SELECT record_id, reject_reason IS NULL AS accepted, reject_reason
FROM (
    SELECT record_id,
        CASE
            WHEN raw.price IS NULL OR raw.area IS NULL THEN 'missing_required'
            WHEN amounts.price IS NULL THEN 'bad_price'
            WHEN amounts.area IS NULL THEN 'bad_area'
            WHEN amounts.price_per_sqm IS NULL THEN 'bad_unit_price'
            WHEN transaction IS NULL THEN 'missing_transaction'
            WHEN transaction IN ('Ζήτηση για Ενοικίαση', 'Ζήτηση για Αγορά', 'Ανταλλαγή')
                THEN 'not_an_offer'
        END AS reject_reason
    FROM raw_listings AS raw JOIN normalize_amounts AS amounts USING (record_id)
)
