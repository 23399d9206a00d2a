WITH tokens AS (
    -- No word is empty, so empty text can stand for the end token.
    SELECT doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents
), folds AS (
    -- CRC-32 of the id's digits, bit by bit: DuckDB has no function for it.
    SELECT doc_id, xor(4294967295, list_reduce(
        flatten(list_transform(
            string_split(doc_id::VARCHAR, ''),
            lambda digit: [ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0])),
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
        4294967295)) % 10 = 0 AS held_out
    FROM documents
), counts AS (
    SELECT token, count(*) AS uses
    FROM tokens JOIN folds USING (doc_id)
    WHERE NOT held_out
    GROUP BY token
), totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
    sum(log10((coalesce(uses, 0) + 0.1)::DOUBLE / (train_tokens + 0.1 * (vocabulary + 1))))
        AS base_score
FROM tokens JOIN folds USING (doc_id) LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
