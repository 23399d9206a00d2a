WITH winners AS (
    SELECT *
    FROM bronze_user_sessions
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY session_id
        ORDER BY end_time IS NULL, ingestion_timestamp DESC, end_time DESC NULLS LAST,
            start_time DESC NULLS LAST, page_views DESC NULLS LAST, user_id DESC NULLS LAST) = 1
)
SELECT session_id, user_id, start_time, end_time,
    CASE WHEN end_time >= start_time
        THEN (epoch_us(end_time) - epoch_us(start_time)) // 60000000 END AS duration_minutes,
    CASE WHEN page_views >= 0 THEN page_views END AS page_views,
    coalesce(duration_minutes IS NOT NULL AND page_views > 0, false) AS is_valid_session
FROM winners
