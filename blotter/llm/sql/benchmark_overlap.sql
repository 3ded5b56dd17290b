WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), items AS (
    SELECT item_id, words, least(len(words), 10) AS n FROM split
    WHERE item_id IS NOT NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, item_id, n, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM (
        SELECT NULL AS doc_id, * FROM items
        UNION ALL
        SELECT * FROM split, (SELECT DISTINCT n FROM items) WHERE item_id IS NULL
    )
), hits AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.start, doc.start + doc.n)) AS word
    FROM runs AS doc JOIN runs AS item USING (run)
    WHERE doc.item_id IS NULL AND item.item_id IS NOT NULL
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
WHERE item_id IS NULL
