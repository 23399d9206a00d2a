WITH files (table_name, n, column_count, distinct_rows, last_ingested) AS (
    SELECT 'products', count(*), 8, count(DISTINCT t), max(ingestion_timestamp)
    FROM bronze_products t
    UNION ALL
    SELECT 'user_events', count(*), 8, count(DISTINCT t), max(ingestion_timestamp)
    FROM bronze_user_events t
    UNION ALL
    SELECT 'user_posts', count(*), 5, count(DISTINCT t), max(ingestion_timestamp)
    FROM bronze_user_posts t
    UNION ALL
    SELECT 'weather_data', count(*), 7, count(DISTINCT t), max(ingestion_timestamp)
    FROM bronze_weather_data t
)
SELECT table_name, n AS source_rows, n AS table_rows, column_count, distinct_rows, last_ingested
FROM files
