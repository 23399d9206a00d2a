SELECT user_id, count(*) AS total_events, count(DISTINCT product_id) AS unique_products_viewed,
    max(event_timestamp::DATE) AS last_activity_date,
    CASE WHEN count(*) < 10 THEN 'new' ELSE 'engaged' END AS user_segment,
    max(ingestion_timestamp) AS last_ingested
FROM bronze_user_events
GROUP BY user_id
