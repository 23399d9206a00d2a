WITH messages AS (
    SELECT *,
        CASE WHEN NOT json_valid(payload) THEN NULL
            WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END AS body
    FROM topic_messages
)
SELECT partition_no, offset_no,
    CASE WHEN json_type(body, '$.post_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(body ->> 'post_id' AS BIGINT) END AS post_id,
    CASE WHEN json_type(body, '$.user_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(body ->> 'user_id' AS BIGINT) END AS user_id,
    body ->> 'title' AS title,
    try_cast(body ->> 'created_timestamp' AS TIMESTAMPTZ) AS created_timestamp,
    broker_timestamp AS ingestion_timestamp
FROM messages
WHERE topic = 'user-posts'
