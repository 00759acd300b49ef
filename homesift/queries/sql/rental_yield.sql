-- uses: priced_ads
SELECT location, type,
    count(*) FILTER (transaction = 'Rent') AS n_rent,
    count(*) FILTER (transaction = 'Sale') AS n_sale,
    median(unit_price) FILTER (transaction = 'Rent') AS rent_per_sqm,
    median(unit_price) FILTER (transaction = 'Sale') AS sale_per_sqm,
    12 * rent_per_sqm / sale_per_sqm AS gross_yield
FROM priced_ads
WHERE location IS NOT NULL AND type IS NOT NULL
GROUP BY location, type
HAVING n_rent > 0 AND n_sale > 0
