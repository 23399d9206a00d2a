WITH messages AS (
    SELECT *,
        CASE WHEN NOT json_valid(payload) THEN NULL
            WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END AS body
    FROM topic_messages
), required (topic, id_field, time_field) AS (
    VALUES ('user-events', 'event_id', 'event_timestamp'),
        ('late-events', 'event_id', 'event_timestamp'),
        ('products', 'product_id', 'ingestion_date'),
        ('weather-data', 'location_id', 'observation_time'),
        ('api-logs', 'log_id', 'call_timestamp'),
        ('user-posts', 'post_id', 'created_timestamp')
)
SELECT topic, partition_no, offset_no, payload,
    CASE WHEN id_field IS NULL THEN 'unknown_topic'
        WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN body IS NULL THEN 'malformed'
        WHEN (body ->> id_field) IS NULL THEN 'missing_id'
        WHEN topic = 'products' AND try_strptime(body ->> time_field, '%Y-%m-%d') IS NULL
            OR try_cast(body ->> time_field AS TIMESTAMPTZ) IS NULL THEN 'bad_time'
    END AS reason
FROM messages LEFT JOIN required USING (topic)
WHERE reason IS NOT NULL
