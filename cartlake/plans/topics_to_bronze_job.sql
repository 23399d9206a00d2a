WITH messages AS (
    SELECT *,
        CASE WHEN NOT json_valid(payload) THEN NULL
            WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END AS body
    FROM topic_messages
)
SELECT 'bronze_' || replace(topic, '-', '_') AS table_name, broker_timestamp::DATE AS ingested_on,
    count(*) AS row_count, count(*) - count(body) AS unreadable_rows,
    max(broker_timestamp) AS last_ingested
FROM messages
WHERE topic IN ('user-events', 'weather-data', 'products', 'api-logs', 'user-posts')
GROUP BY table_name, ingested_on
