WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size, unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda first: array_to_string(words[first:first + size - 1], ' '))) AS phrase
    FROM worded
    WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT id AS doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest(list_transform(
            range(1, len(words) - size + 2),
            lambda first: array_to_string(words[first:first + size - 1], ' '))) AS phrase
    FROM worded, (SELECT DISTINCT size FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM phrases JOIN windows USING (size, phrase)
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals ON totals.doc_id = id
WHERE NOT is_item
