WITH sales AS (
    SELECT event_timestamp::DATE AS summary_date,
        coalesce(sum(event_value) FILTER (event_type = 'purchase'), 0) AS total_revenue,
        count(*) FILTER (event_type = 'purchase') AS total_orders,
        count(DISTINCT user_id) FILTER (event_type = 'purchase') AS unique_customers
    FROM bronze_user_events
    WHERE event_timestamp IS NOT NULL
    GROUP BY summary_date
), visits AS (
    SELECT DISTINCT user_id, event_timestamp::DATE AS day
    FROM bronze_user_events
    WHERE user_id IS NOT NULL
), recent_users AS (
    SELECT summary_date, max(day) < summary_date - 30 AS lapsed
    FROM sales JOIN visits ON day BETWEEN summary_date - 31 AND summary_date
    GROUP BY summary_date, user_id
    HAVING min(day) < summary_date
)
SELECT *, total_revenue / nullif(total_orders, 0) AS avg_order_value,
    (SELECT avg(lapsed::INT) FROM recent_users r WHERE r.summary_date = sales.summary_date)
        AS churn_rate,
    (SELECT 100 * avg(success_flag::INT) FROM bronze_api_logs
        WHERE call_timestamp::DATE = summary_date) AS system_uptime_pct
FROM sales
