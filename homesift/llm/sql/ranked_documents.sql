WITH texts AS (
    SELECT 'document' AS kind, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', NULL, item_id, text FROM benchmark
), terms AS (
    SELECT kind, row_no, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counts AS (
    SELECT row_no, id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY row_no) AS n
    FROM terms WHERE kind = 'document' GROUP BY row_no, id, term
), corpus AS (
    SELECT count(DISTINCT row_no) AS n_docs, sum(tf) AS n_terms FROM counts
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts, corpus GROUP BY term, n_docs
), scores AS (
    SELECT item_id, doc_id, sum(weight * (
        1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_docs // n_terms))))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE kind = 'item')
    JOIN counts USING (term) JOIN weights USING (term), corpus
    GROUP BY item_id, row_no, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
