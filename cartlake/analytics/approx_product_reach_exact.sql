SELECT product_id,
    count(*) FILTER (event_type = 'view') AS total_views,
    count(*) FILTER (event_type = 'purchase') AS total_purchases,
    count(DISTINCT user_id) FILTER (event_type = 'view') AS unique_viewers,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS unique_buyers
FROM bronze_user_events
WHERE event_type IN ('view', 'purchase') AND product_id IS NOT NULL
GROUP BY product_id
