WITH known AS (
    SELECT *, event_timestamp::DATE AS day
    FROM bronze_user_events
    WHERE user_id IS NOT NULL AND day < DATE '2025-03-01'
), sessions AS (
    SELECT user_id,
        (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 6e7 AS minutes,
        count(*) FILTER (event_type = 'purchase') > 0 AS converted
    FROM known
    WHERE session_id IS NOT NULL
    GROUP BY user_id, session_id
), visits AS (
    SELECT user_id, count(*) AS sessions, avg(minutes) AS minutes, avg(converted::INT) AS rate
    FROM sessions
    GROUP BY user_id
), customers AS (
    SELECT user_id, coalesce(sum(event_value) FILTER (event_type = 'purchase'), 0) AS spent,
        count(DISTINCT day) / (max(day) - min(day) + 1) AS engagement
    FROM known
    GROUP BY user_id
)
SELECT user_id AS customer_id, DATE '2025-03-01' AS feature_date,
    coalesce(sessions, 0) AS total_sessions, minutes AS avg_session_duration,
    rate AS conversion_rate, spent AS lifetime_value, engagement AS engagement_score
FROM customers LEFT JOIN visits USING (user_id)
