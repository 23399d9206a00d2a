WITH arrivals (table_name, day) AS (
    SELECT 'bronze_user_events', ingestion_timestamp::DATE FROM bronze_user_events
    UNION ALL SELECT 'bronze_products', ingestion_timestamp::DATE FROM bronze_products
    UNION ALL SELECT 'bronze_weather_data', ingestion_timestamp::DATE FROM bronze_weather_data
    UNION ALL SELECT 'bronze_api_logs', ingestion_timestamp::DATE FROM bronze_api_logs
    UNION ALL SELECT 'bronze_user_posts', ingestion_timestamp::DATE FROM bronze_user_posts
), counts AS (
    SELECT table_name, day, count(*) AS n FROM arrivals GROUP BY table_name, day
), calendar AS (
    SELECT table_name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM counts
    GROUP BY table_name
), baselines AS (
    SELECT table_name, day AS ingested_on, coalesce(n, 0) AS row_count,
        CASE WHEN count(*) OVER earlier = 14 THEN avg(row_count) OVER earlier END AS baseline_mean,
        CASE WHEN count(*) OVER earlier = 14 THEN stddev_samp(row_count) OVER earlier END
            AS baseline_stddev
    FROM calendar LEFT JOIN counts USING (table_name, day)
    WINDOW earlier AS (
        PARTITION BY table_name ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(abs(row_count - baseline_mean) > 3 * baseline_stddev + 1e-9, false) AS is_anomaly
FROM baselines
