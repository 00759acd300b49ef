-- uses: export_listings_csv
-- Files give the same rows whether they are read in splits or whole.
SELECT * FROM export_listings_csv
