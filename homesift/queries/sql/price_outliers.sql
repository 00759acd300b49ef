-- uses: priced_ads
SELECT listing_id, transaction, location, unit_price, exp(centre) AS typical_unit_price,
    0.6745 * (ln(unit_price) - centre) / spread AS score
FROM priced_ads
JOIN (
    SELECT transaction, location, median(ln(unit_price)) AS centre, mad(ln(unit_price)) AS spread
    FROM priced_ads
    GROUP BY transaction, location
    HAVING count(*) >= 10 AND spread >= 0.000001
) USING (transaction, location)
WHERE abs(score) > 3.5
