WITH delayed AS (
    SELECT *, floor(epoch(ingestion_timestamp)) - floor(epoch(event_timestamp)) AS delay
    FROM bronze_user_events
    WHERE event_timestamp IS NOT NULL
), marked AS (
    SELECT *, EXISTS (
        FROM replay_queue
        WHERE NOT processed AND event_date = strftime(event_timestamp, '%Y-%m-%d')) AS is_open
    FROM delayed
)
SELECT event_timestamp::DATE AS event_date, user_id, session_id, count(*) AS total_events,
    sum(event_value) AS session_value, min(event_timestamp) AS session_start,
    max(event_timestamp) AS session_end,
    (floor(epoch(session_end)) - floor(epoch(session_start))) / 60 AS session_duration_min,
    CASE WHEN is_open THEN 'late_data_arrival' END AS reprocessing_reason
FROM marked
WHERE delay <= 3600 OR is_open AND delay <= 48 * 3600
GROUP BY event_date, user_id, session_id, is_open
