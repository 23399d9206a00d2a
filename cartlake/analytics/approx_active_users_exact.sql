WITH visits AS (
    SELECT user_id, event_timestamp::DATE AS day, count(*) AS events
    FROM bronze_user_events
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY user_id, day
), days AS (
    SELECT day AS activity_date, sum(events)::BIGINT AS event_count FROM visits GROUP BY day
)
SELECT activity_date, event_count,
    count(DISTINCT user_id) FILTER (day = activity_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > activity_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d
FROM days JOIN visits ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date, event_count
