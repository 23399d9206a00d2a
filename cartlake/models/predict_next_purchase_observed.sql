WITH purchases AS (
    SELECT user_id, event_timestamp::DATE - DATE '2025-01-30' AS day
    FROM bronze_user_events
    WHERE user_id IS NOT NULL AND event_type = 'purchase'
)
SELECT user_id AS customer_id, count(DISTINCT day) FILTER (day < 0) AS purchase_days,
    least(coalesce(min(day) FILTER (day >= 0), 30), 30)::INT AS actual_days
FROM purchases
GROUP BY user_id
HAVING min(day) < 0
