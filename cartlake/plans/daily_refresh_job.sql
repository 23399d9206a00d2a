WITH messages AS (
    SELECT *,
        CASE WHEN NOT json_valid(payload) THEN NULL
            WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END AS body
    FROM topic_messages
), events AS (
    SELECT user_id, event_timestamp FROM bronze_user_events
    UNION ALL
    SELECT body ->> 'user_id', try_cast(body ->> 'event_timestamp' AS TIMESTAMPTZ)
    FROM messages
    WHERE topic = 'user-events'
)
SELECT user_id AS customer_id, count(*) AS total_orders, 25::DOUBLE * count(*) AS total_spent,
    max(event_timestamp::DATE) AS last_order_date,
    CASE WHEN count(*) > 20 THEN 'Gold' WHEN count(*) > 10 THEN 'Silver'
        ELSE 'Bronze' END AS customer_tier,
    CASE WHEN DATE '2025-03-08' - last_order_date > 30 THEN 0.8
        ELSE 0.2 END::DOUBLE AS churn_risk_score
FROM events
GROUP BY user_id
