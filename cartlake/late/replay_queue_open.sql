WITH delayed AS (
    SELECT *, floor(epoch(ingestion_timestamp)) - floor(epoch(event_timestamp)) AS delay
    FROM bronze_user_events
    WHERE event_timestamp IS NOT NULL
), late AS (
    SELECT strftime(event_timestamp, '%Y-%m-%d') AS event_date, count(*) AS events,
        sum(event_value) FILTER (event_type = 'purchase') AS revenue
    FROM delayed
    WHERE delay > 3600 AND delay <= 48 * 3600
    GROUP BY event_date
), waiting AS (
    SELECT event_date, count(*) AS open_entries, min(trigger_timestamp) AS waiting_since
    FROM replay_queue
    WHERE NOT processed AND event_date IS NOT NULL
    GROUP BY event_date
)
SELECT event_date, open_entries, waiting_since, coalesce(events, 0) AS late_events,
    coalesce(revenue, 0) AS late_revenue,
    try_cast(event_date AS DATE)::VARCHAR IS NOT DISTINCT FROM event_date AS is_valid_date,
    greatest((epoch_us(TIMESTAMP '2025-03-01') - epoch_us(waiting_since)) / 3.6e9, 0)
        AS waiting_hours
FROM waiting LEFT JOIN late USING (event_date)
