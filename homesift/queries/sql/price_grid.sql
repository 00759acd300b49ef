-- uses: priced_ads
WITH ads AS (
    SELECT transaction, floor(lat * 100)::INTEGER AS cell_y, floor(lon * 100)::INTEGER AS cell_x,
        unit_price
    FROM priced_ads
    WHERE is_located
),
cells AS (
    SELECT transaction, cell_y, cell_x, count(*) AS n_ads, median(unit_price) AS median_unit_price
    FROM ads
    GROUP BY ALL
)
SELECT cells.*, count(*) AS n_nearby, median(unit_price) AS nearby_median
FROM cells JOIN ads USING (transaction)
WHERE abs(ads.cell_y - cells.cell_y) <= 1 AND abs(ads.cell_x - cells.cell_x) <= 1
GROUP BY ALL
