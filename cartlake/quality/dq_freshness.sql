WITH arrivals (table_name, arrival) AS (
    SELECT 'bronze_user_events', ingestion_timestamp FROM bronze_user_events
    UNION SELECT 'bronze_weather_data', ingestion_timestamp FROM bronze_weather_data
    UNION SELECT 'bronze_products', ingestion_timestamp FROM bronze_products
    UNION SELECT 'bronze_api_logs', ingestion_timestamp FROM bronze_api_logs
    UNION SELECT 'bronze_user_posts', ingestion_timestamp FROM bronze_user_posts
), pauses AS (
    SELECT *,
        (epoch_us(arrival) - epoch_us(lag(arrival) OVER (PARTITION BY table_name ORDER BY arrival)))
            / 60e6 AS minutes
    FROM arrivals
    WHERE arrival::DATE < DATE '2025-03-01'
), feeds (table_name) AS (
    VALUES ('bronze_user_events'), ('bronze_weather_data'), ('bronze_products'),
        ('bronze_api_logs'), ('bronze_user_posts')
)
SELECT table_name, max(arrival) AS last_arrival,
    (epoch_us(TIMESTAMPTZ '2025-03-01') - epoch_us(last_arrival)) / 60e6 AS minutes_stale,
    count(*) FILTER (minutes > 5) AS silences,
    max(minutes) FILTER (minutes > 5) AS longest_silence_minutes,
    coalesce(minutes_stale <= 5, false) AS is_fresh
FROM feeds LEFT JOIN pauses USING (table_name)
GROUP BY table_name
