WITH delayed AS (
    SELECT *, floor(epoch(ingestion_timestamp)) - floor(epoch(event_timestamp)) AS delay
    FROM bronze_user_events
    WHERE event_timestamp IS NOT NULL
)
SELECT strftime(event_timestamp, '%Y-%m-%d') AS event_date, count(*) AS late_events,
    min(ingestion_timestamp) AS first_arrival, max(ingestion_timestamp) AS last_arrival,
    'late_data_detected' AS reason, false AS processed
FROM delayed
WHERE delay > 3600 AND delay <= 48 * 3600
GROUP BY event_date
