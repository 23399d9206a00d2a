WITH messages AS (
    SELECT *,
        CASE WHEN NOT json_valid(payload) THEN NULL
            WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END AS body
    FROM topic_messages
)
SELECT partition_no, offset_no,
    body ->> 'event_id' AS event_id,
    body ->> 'user_id' AS user_id,
    body ->> 'event_type' AS event_type,
    body ->> 'product_id' AS product_id,
    try_cast(body ->> 'event_timestamp' AS TIMESTAMPTZ) AS event_timestamp,
    CASE WHEN json_type(body, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (body ->> 'value')::DOUBLE END AS event_value,
    body ->> 'session_id' AS session_id,
    broker_timestamp AS ingestion_timestamp
FROM messages
WHERE topic = 'user-events'
