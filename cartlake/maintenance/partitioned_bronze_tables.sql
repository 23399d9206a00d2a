WITH placed (table_name, partition_value, arrival) AS (
    SELECT 'bronze_products', category, ingestion_timestamp FROM bronze_products
    UNION ALL
    SELECT 'bronze_user_sessions', strftime(start_time, '%Y-%m-%d'), ingestion_timestamp
    FROM bronze_user_sessions
    UNION ALL
    SELECT 'bronze_user_events', strftime(event_timestamp, '%Y-%m-%d'), ingestion_timestamp
    FROM bronze_user_events
)
SELECT table_name, partition_value, count(*) AS row_count, max(arrival) AS last_ingested
FROM placed
GROUP BY table_name, partition_value
