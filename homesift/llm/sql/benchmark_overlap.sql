-- Every window of every item, joined to every run of as many words in every document.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), worded AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE NOT is_document AND len(words) > 0
), runs AS (
    SELECT doc_id, item_id, is_document, size, unnest(
        list_transform(
            range(1, len(words) - size + 2),
            lambda n: {'start': n, 'run': array_to_string(words[n:n + size - 1], ' ')}),
        recursive := true)
    FROM worded JOIN sizes ON is_document OR size = least(len(words), 10)
), hits AS (
    SELECT found.doc_id, windows.item_id, unnest(range(found.start, found.start + found.size)) AS word_no
    FROM runs AS found JOIN runs AS windows USING (run)
    WHERE found.is_document AND NOT windows.is_document
)
SELECT doc_id, n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word_no) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE is_document) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
