WITH delayed AS (
    SELECT *, floor(epoch(ingestion_timestamp)) - floor(epoch(event_timestamp)) AS delay
    FROM bronze_user_events
    WHERE event_timestamp IS NOT NULL
)
SELECT event_id, user_id, event_timestamp, ingestion_timestamp AS processing_timestamp,
    delay / 3600 AS arrival_delay_hours, floor(delay / 60)::BIGINT AS delay_minutes,
    CASE WHEN delay <= 3600 THEN 'On-time' WHEN delay <= 6 * 3600 THEN 'Slightly Late'
        WHEN delay <= 24 * 3600 THEN 'Late' WHEN delay <= 48 * 3600 THEN 'Very Late'
        ELSE 'Too Late' END AS late_data_category,
    CASE WHEN delay <= 3600 THEN 100 WHEN delay <= 6 * 3600 THEN 90
        WHEN delay <= 24 * 3600 THEN 75 WHEN delay <= 48 * 3600 THEN 50
        ELSE 0 END::DOUBLE AS data_quality_score
FROM delayed
WHERE delay > 3600
