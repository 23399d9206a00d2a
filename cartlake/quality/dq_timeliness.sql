WITH arrivals (table_name, arrival, own_time) AS (
    SELECT 'bronze_user_events', ingestion_timestamp, event_timestamp FROM bronze_user_events
    UNION ALL
    SELECT 'bronze_api_logs', ingestion_timestamp, call_timestamp FROM bronze_api_logs
    UNION ALL
    SELECT 'bronze_weather_data', ingestion_timestamp, observation_time FROM bronze_weather_data
    UNION ALL
    SELECT 'bronze_user_posts', ingestion_timestamp, created_timestamp FROM bronze_user_posts
), delays AS (
    SELECT *, floor(epoch(arrival)) - floor(epoch(own_time)) AS delay
    FROM arrivals
    WHERE own_time IS NOT NULL
)
SELECT table_name, arrival::DATE AS ingested_on, count(*) AS row_count,
    avg(delay) / 60 AS avg_delay_minutes, max(delay) / 60 AS max_delay_minutes,
    count(*) FILTER (delay > 1800) AS late_rows, count(*) FILTER (delay < 0) AS future_rows,
    avg(delay) < 300 AS avg_ok, max(delay) < 1800 AS max_ok, 100 * late_rows < row_count AS late_ok,
    future_rows = 0 AS future_ok
FROM delays
GROUP BY table_name, ingested_on
