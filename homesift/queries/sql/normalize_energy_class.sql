SELECT record_id, stated AS stated_class,
    CASE
        WHEN stated = 'Εξαιρείται' THEN 'Excluded'
        WHEN stated = 'Έκδοση σε εξέλιξη' THEN 'In progress'
        WHEN regexp_full_match(stated, '[\x{0391}-\x{0398}][+]?')
            THEN chr(unicode(stated) - 913 + 65) || stated[2:]
        WHEN stated IN ('Z', 'Z+') THEN 'F' || stated[2:]
        WHEN stated IN ('H', 'H+') THEN 'G' || stated[2:]
        ELSE stated
    END AS energy_performance_index
FROM (SELECT record_id, energy_performance_index AS stated FROM raw_listings)
