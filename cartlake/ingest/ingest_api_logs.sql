WITH messages AS (
    SELECT *,
        CASE WHEN NOT json_valid(payload) THEN NULL
            WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END AS body
    FROM topic_messages
)
SELECT partition_no, offset_no,
    body ->> 'log_id' AS log_id,
    body ->> 'api_source' AS api_source,
    CASE WHEN json_type(body, '$.response_time_ms') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(body ->> 'response_time_ms' AS INT) END AS response_time_ms,
    CASE WHEN json_type(body, '$.success_flag') = 'BOOLEAN'
        THEN (body ->> 'success_flag')::BOOLEAN END AS success_flag,
    try_cast(body ->> 'call_timestamp' AS TIMESTAMPTZ) AS call_timestamp,
    broker_timestamp AS ingestion_timestamp
FROM messages
WHERE topic = 'api-logs'
