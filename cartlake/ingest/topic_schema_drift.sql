WITH messages AS (
    SELECT *,
        CASE WHEN NOT json_valid(payload) THEN NULL
            WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END AS body
    FROM topic_messages
), objects AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS topic_size FROM messages WHERE body IS NOT NULL
), fields AS (
    SELECT topic, topic_size, broker_timestamp, f.key AS field_name,
        CASE WHEN f.type = 'VARCHAR' THEN 'string'
            WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(f.type) END AS json_type
    FROM objects, json_each(body) f
    QUALIFY f.id = max(f.id) OVER (PARTITION BY topic, partition_no, offset_no, f.key)
)
SELECT topic, field_name, json_type, count(*) AS message_count, count(*) / topic_size AS share,
    min(broker_timestamp) AS first_seen, max(broker_timestamp) AS last_seen
FROM fields
GROUP BY topic, topic_size, field_name, json_type
