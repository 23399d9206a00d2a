WITH delayed AS (
    SELECT *, floor(epoch(ingestion_timestamp)) - floor(epoch(event_timestamp)) AS delay
    FROM bronze_user_events
    WHERE event_timestamp IS NOT NULL
), marked AS (
    SELECT *, epoch_us(event_timestamp) - lag(epoch_us(event_timestamp)) OVER (
        PARTITION BY user_id ORDER BY event_timestamp) > 1800000000 AS follows_pause
    FROM delayed
    WHERE user_id IS NOT NULL AND delay <= 48 * 3600
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (
        PARTITION BY user_id ORDER BY event_timestamp) AS visit
    FROM marked
)
SELECT user_id, min(event_timestamp) AS start_time, max(event_timestamp) AS end_time,
    (epoch_us(end_time) - epoch_us(start_time)) // 60000000 AS duration_minutes,
    count(*) AS event_count, count(*) FILTER (event_type = 'view') AS page_views,
    count(*) FILTER (event_type = 'purchase') > 0 AS converted, page_views > 0 AS is_valid_session
FROM numbered
GROUP BY user_id, visit
