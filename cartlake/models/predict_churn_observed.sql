WITH visits AS (
    SELECT user_id, event_timestamp::DATE - DATE '2025-01-30' AS day
    FROM bronze_user_events
    WHERE user_id IS NOT NULL
)
SELECT user_id AS customer_id, (-max(day) FILTER (day < 0))::INT AS days_inactive,
    count(*) FILTER (day BETWEEN 0 AND 29) = 0 AS churned
FROM visits
GROUP BY user_id
HAVING min(day) < 0
