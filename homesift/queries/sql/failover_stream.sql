-- uses: stream_clean_listings
-- A job that moves to a recovered store loses no record, and repeats none.
SELECT * FROM stream_clean_listings
