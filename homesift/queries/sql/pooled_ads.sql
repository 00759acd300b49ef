-- Stored rows and cleaned records together.
-- uses: keyed_listings, keyed_records
SELECT * FROM keyed_listings
UNION ALL BY NAME
SELECT * FROM keyed_records
