WITH weeks AS (
    SELECT user_id, date_trunc('week', event_timestamp)::DATE AS week
    FROM bronze_user_events
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), users AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks
    GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention_rate
FROM weeks JOIN users USING (user_id)
GROUP BY cohort_week, week, cohort_size
