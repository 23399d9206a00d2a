SELECT user_id, count(*) AS total_events, count(DISTINCT product_id) AS unique_products_viewed,
    0::DOUBLE AS avg_session_duration, max(event_timestamp::DATE) AS last_activity_date,
    CASE WHEN count(*) < 10 THEN 'new' ELSE 'engaged' END AS user_segment
FROM bronze_user_events
GROUP BY user_id
