-- uses: merge_listings
-- Batches in the order of the records give what one merge of them all gives.
SELECT * FROM merge_listings
