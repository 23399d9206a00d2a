WITH delayed AS (
    SELECT *, floor(epoch(ingestion_timestamp)) - floor(epoch(event_timestamp)) AS delay
    FROM bronze_user_events
    WHERE event_timestamp IS NOT NULL
), sessions AS (
    SELECT DISTINCT strftime(event_timestamp, '%Y-%m-%d') AS day, user_id, session_id
    FROM delayed
    WHERE delay <= 48 * 3600
), entries AS (
    SELECT *, NOT processed AND event_date IS NOT NULL AS replayed FROM replay_queue
)
SELECT event_date, trigger_batch_id, trigger_timestamp, reason,
    CASE WHEN replayed THEN true ELSE processed END AS processed,
    CASE WHEN replayed THEN TIMESTAMPTZ '2025-03-01 00:00:00+00' END AS processed_timestamp,
    CASE WHEN replayed THEN (SELECT count(*) FROM sessions WHERE day = event_date) END
        AS sessions_recomputed
FROM entries
