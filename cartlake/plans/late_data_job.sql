WITH messages AS (
    SELECT *,
        CASE WHEN NOT json_valid(payload) THEN NULL
            WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END AS body
    FROM topic_messages
), events AS (
    SELECT body ->> 'user_id' AS user_id, body ->> 'session_id' AS session_id,
        try_strptime(body ->> 'event_timestamp', '%Y-%m-%d %H:%M:%S') AS happened,
        floor(epoch(broker_timestamp)) - epoch(happened) AS delay
    FROM messages
    WHERE topic IN ('user-events', 'late-events') AND length(body ->> 'event_timestamp') = 19
), accepted AS (
    SELECT *, happened::DATE AS day FROM events WHERE delay <= 48 * 3600
), windows AS (
    SELECT DISTINCT user_id, session_id, floor(epoch(happened) / 300) - unnest([0, 1]) FROM accepted
), queued AS (
    SELECT DISTINCT day FROM accepted WHERE delay > 3600
)
SELECT 'streaming_events' AS output_name, count(*) AS row_count FROM accepted WHERE delay <= 3600
UNION ALL SELECT 'streaming_events_late', count(*) FROM accepted WHERE delay > 3600
UNION ALL SELECT 'rejected_late_data', count(*) FROM events WHERE delay > 48 * 3600
UNION ALL SELECT 'late_data_alerts', count(*) FROM events WHERE delay > 3600
UNION ALL SELECT 'streaming_session_metrics', count(*) FROM windows
UNION ALL SELECT 'reprocessing_queue', count(*) FROM queued
UNION ALL
SELECT 'session_metrics_reprocessed', count(DISTINCT (day, user_id, session_id))
FROM accepted JOIN queued USING (day)
