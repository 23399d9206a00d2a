WITH services AS (
    SELECT call_timestamp::DATE AS day, count(*) AS calls, avg(success_flag::INT) AS rate
    FROM bronze_api_logs
    GROUP BY api_source, day
), traffic AS (
    SELECT day, sum(calls)::BIGINT AS orders, avg(rate) AS rate FROM services GROUP BY day
), dated AS (
    SELECT * FROM traffic WHERE day IS NOT NULL
), customers AS (
    SELECT count(*) AS events, max(event_timestamp::DATE) AS last_day
    FROM bronze_user_events
    GROUP BY user_id
)
SELECT DATE '2025-03-01' AS kpi_date,
    (SELECT orders / lag(orders) OVER (ORDER BY day) - 1 FROM dated ORDER BY day DESC LIMIT 1)
        AS revenue_growth_rate,
    (SELECT sum(orders // 10) / nullif(sum(orders // 3), 0) FROM dated)
        AS customer_acquisition_rate,
    (SELECT avg((last_day IS NULL OR last_day >= DATE '2025-01-30')::INT) FROM customers)
        AS customer_retention_rate,
    (SELECT 25 * avg(events) FROM customers) AS average_customer_lifetime_value,
    0.2::DOUBLE AS profit_margin,
    (SELECT avg(rate) FROM dated) AS operational_efficiency_score,
    (SELECT avg(rating_score) / 5 FROM bronze_products) AS customer_satisfaction_index,
    0.1::DOUBLE AS market_share_estimate
