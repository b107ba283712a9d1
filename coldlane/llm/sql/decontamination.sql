-- The words of each document inside 10-word windows of benchmark items, and those items.
WITH texts AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark
    )
),
placed AS (
    SELECT * EXCLUDE (words), least(len(words), 10) AS own_size, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM (SELECT *, row_number() OVER () AS text_number FROM texts)
),
phrases AS MATERIALIZED (
    SELECT doc_id, item_id, is_item, place, size, string_agg(word, ' ') OVER ahead AS phrase
    FROM placed
    JOIN (SELECT DISTINCT own_size AS size FROM placed WHERE is_item)
        ON NOT is_item OR size = own_size
    WINDOW ahead AS (
        PARTITION BY text_number, size ORDER BY place
        ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING
    )
    QUALIFY count(*) OVER ahead = size
),
hits AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.place, doc.place + doc.size)) AS place
    FROM phrases AS doc JOIN phrases AS item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, coalesce(len(words), 0) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
