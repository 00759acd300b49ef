-- uses: category_values
SELECT record_id,
    max(translated_value) FILTER (field = 'transaction') AS transaction,
    max(translated_value) FILTER (field = 'type') AS type,
    max(translated_value) FILTER (field = 'type_of_type') AS type_of_type,
    max(translated_value) FILTER (field = 'stone') AS stone,
    max(translated_value) FILTER (field = 'heating') AS heating,
    max(translated_value) FILTER (field = 'orientation') AS orientation,
    max(translated_value) FILTER (field = 'view') AS view,
    max(translated_value) FILTER (field = 'condition') AS condition
FROM category_values
GROUP BY record_id
