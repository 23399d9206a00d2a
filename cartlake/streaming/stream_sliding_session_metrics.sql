WITH delayed AS (
    SELECT *, floor(epoch(ingestion_timestamp)) - floor(epoch(event_timestamp)) AS delay
    FROM bronze_user_events
    WHERE event_timestamp IS NOT NULL
), placed AS (
    SELECT *, floor(epoch(event_timestamp) / 300) * 300 - unnest([0, 300]) AS start
    FROM delayed
    WHERE delay <= 48 * 3600
)
SELECT to_timestamp(start) AS window_start, to_timestamp(start + 600) AS window_end, user_id,
    session_id, count(*) AS event_count, sum(event_value) AS total_value,
    min(event_timestamp) AS first_event_time, max(event_timestamp) AS last_event_time,
    (floor(epoch(last_event_time)) - floor(epoch(first_event_time))) / 60
        AS session_duration_minutes,
    avg(delay) / 3600 AS avg_delay_hours, max(delay) > 3600 AS contains_late_data,
    count(*) FILTER (delay <= 3600) AS on_time_events,
    count(*) FILTER (delay > 3600 AND delay <= 6 * 3600) AS slightly_late_events,
    count(*) FILTER (delay > 6 * 3600 AND delay <= 24 * 3600) AS late_events,
    count(*) FILTER (delay > 24 * 3600) AS very_late_events
FROM placed
GROUP BY start, user_id, session_id
