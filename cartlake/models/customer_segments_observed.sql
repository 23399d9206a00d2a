SELECT user_id AS customer_id,
    (DATE '2025-03-01' - max(event_timestamp::DATE))::INT AS recency_days,
    count(DISTINCT event_timestamp::DATE) AS active_days,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM bronze_user_events
WHERE user_id IS NOT NULL AND event_timestamp::DATE < DATE '2025-03-01'
GROUP BY user_id
