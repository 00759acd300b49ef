-- One row per record and category, with the text before and after translation.
SELECT record_id, field, raw_value,
    list_reduce(steps, lambda so_far, step: [replace(so_far[1], step[1], step[2])], [raw_value])[1]
        AS translated_value
FROM raw_listings
    UNPIVOT INCLUDE NULLS (raw_value FOR field IN (
        transaction, type, type_of_type, stone, heating, orientation, view, condition
    ))
JOIN (
    SELECT field, list([term, replacement] ORDER BY step_no) AS steps FROM vocabulary GROUP BY field
) USING (field)
