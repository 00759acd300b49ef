-- uses: category_values
SELECT field, raw_value, translated_value, count(*) AS n_records,
    count(*) / sum(count(*)) OVER (PARTITION BY field) AS share
FROM category_values
WHERE raw_value IS NOT NULL
GROUP BY field, raw_value, translated_value
QUALIFY regexp_matches(translated_value, '[\x{0370}-\x{03FF}\x{1F00}-\x{1FFF}]')
