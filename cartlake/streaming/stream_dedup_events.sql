SELECT DISTINCT * EXCLUDE (ingestion_timestamp)
FROM bronze_user_events
WHERE event_id IS NOT NULL
    AND floor(epoch(ingestion_timestamp)) - floor(epoch(event_timestamp)) <= 48 * 3600
