-- uses: normalize_amounts, normalize_floor_rooms, normalize_dates
WITH outcomes AS (
    SELECT date_trunc('month', fetched_at)::DATE AS month_start,
        unnest([
            ('price', raw.price, amounts.price IS NULL),
            ('area', raw.area, amounts.area IS NULL),
            ('price_per_sqm', raw.price_per_sqm, amounts.price_per_sqm IS NULL),
            ('floor', raw.floor, counts.floor IS NULL),
            ('bedrooms', raw.bedrooms, counts.bedrooms IS NULL),
            ('bathrooms', raw.bathrooms, counts.bathrooms IS NULL),
            ('upload_date', raw.upload_date, dates.upload_date IS NULL),
            ('available_date', raw.available_date, dates.available_date IS NULL),
            ('construction_year', raw.construction_year, dates.construction_year IS NULL),
            ('renovation_year', raw.renovation_year, dates.renovation_year IS NULL)
        ]::STRUCT(field VARCHAR, written VARCHAR, is_null BOOLEAN)[], recursive := true)
    FROM raw_listings AS raw
    JOIN normalize_amounts AS amounts USING (record_id)
    JOIN normalize_floor_rooms AS counts USING (record_id)
    JOIN normalize_dates AS dates USING (record_id)
)
SELECT month_start, field, count(*) AS n_records, count(written) AS n_present,
    count(written) FILTER (is_null) AS n_failed,
    n_failed / nullif(n_present, 0) AS failed_share,
    first(written ORDER BY n_alike DESC, written) FILTER (is_null AND written IS NOT NULL)
        AS top_failure
FROM (SELECT *, count(*) OVER (PARTITION BY month_start, field, written) AS n_alike FROM outcomes)
GROUP BY month_start, field
