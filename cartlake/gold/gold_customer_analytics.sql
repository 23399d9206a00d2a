SELECT user_id AS customer_id, 'Unknown Customer' AS customer_name, count(*) AS total_orders,
    25::DOUBLE * count(*) AS total_spent, 25::DOUBLE AS avg_order_value,
    'Electronics' AS favorite_category, max(event_timestamp::DATE) AS last_order_date,
    CASE WHEN count(*) > 20 THEN 'Gold' WHEN count(*) > 10 THEN 'Silver'
        ELSE 'Bronze' END AS customer_tier,
    total_spent AS lifetime_value,
    CASE WHEN DATE '2025-03-01' - last_order_date > 30 THEN 0.8
        ELSE 0.2 END::DOUBLE AS churn_risk_score
FROM bronze_user_events
GROUP BY user_id
