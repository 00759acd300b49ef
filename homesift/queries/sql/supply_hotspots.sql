-- uses: distinct_ads
WITH RECURSIVE dense AS (
    SELECT floor(lat * 200)::INTEGER AS cell_y, floor(lon * 200)::INTEGER AS cell_x,
        count(*) AS n_ads, min(listing_id) AS first_id
    FROM distinct_ads
    WHERE is_located
    GROUP BY 1, 2
    HAVING n_ads >= 3
),
reached AS (
    SELECT * FROM dense
    UNION
    SELECT dense.cell_y, dense.cell_x, dense.n_ads, reached.first_id
    FROM reached JOIN dense
        ON dense.cell_y BETWEEN reached.cell_y - 1 AND reached.cell_y + 1
        AND dense.cell_x BETWEEN reached.cell_x - 1 AND reached.cell_x + 1
)
SELECT *, count(*) OVER hotspot AS hotspot_cells, (sum(n_ads) OVER hotspot)::BIGINT AS hotspot_ads
FROM (SELECT cell_y, cell_x, n_ads, min(first_id) AS hotspot_id FROM reached GROUP BY ALL)
WINDOW hotspot AS (PARTITION BY hotspot_id)
