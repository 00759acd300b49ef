-- CSV can't tell an empty text from an absent one; everything else survives.
-- uses: backup_listings
SELECT * REPLACE (
    nullif(url, '') AS url,
    nullif(code, '') AS code,
    nullif(report_code, '') AS report_code,
    nullif(transaction, '') AS transaction,
    nullif(type, '') AS type,
    nullif(location, '') AS location,
    nullif(stone, '') AS stone,
    nullif(type_of_type, '') AS type_of_type,
    nullif(wc, '') AS wc,
    nullif(heating, '') AS heating,
    nullif(energy_performance_index, '') AS energy_performance_index,
    nullif(orientation, '') AS orientation,
    nullif(view, '') AS view,
    nullif(other, '') AS other,
    nullif(visits, '') AS visits,
    nullif(condition, '') AS condition,
    nullif(name, '') AS name,
    nullif(description, '') AS description
)
FROM backup_listings
