WITH messages AS (
    SELECT topic, partition_no, offset_no,
        coalesce(
            min(offset_no) FILTER (broker_timestamp >= DATE '2025-03-05') OVER own,
            max(offset_no) OVER own + 1) AS start_offset,
        CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS readable
    FROM topic_messages
    WHERE topic IN ('user-events', 'weather-data', 'products', 'api-logs', 'user-posts')
    WINDOW own AS (PARTITION BY topic, partition_no)
)
SELECT topic, partition_no, start_offset,
    count(*) FILTER (offset_no >= start_offset) AS first_run_rows,
    count(*) FILTER (offset_no < start_offset) AS recovered_rows,
    count(*) FILTER (NOT readable) AS unreadable_rows, max(offset_no) + 1 AS next_offset
FROM messages
GROUP BY topic, partition_no, start_offset
