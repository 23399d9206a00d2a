WITH messages AS (
    SELECT *,
        CASE WHEN NOT json_valid(payload) THEN NULL
            WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END AS body
    FROM topic_messages
)
SELECT partition_no, offset_no,
    CASE WHEN json_type(body, '$.product_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(body ->> 'product_id' AS BIGINT) END AS product_id,
    body ->> 'title' AS title,
    CASE WHEN json_type(body, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (body ->> 'price')::DOUBLE END AS price,
    body ->> 'category' AS category,
    CASE WHEN json_type(body, '$.rating_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (body ->> 'rating_score')::DOUBLE END AS rating_score,
    CASE WHEN json_type(body, '$.rating_count') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(body ->> 'rating_count' AS INT) END AS rating_count,
    try_strptime(body ->> 'ingestion_date', '%Y-%m-%d')::DATE AS ingestion_date,
    broker_timestamp AS ingestion_timestamp
FROM messages
WHERE topic = 'products'
