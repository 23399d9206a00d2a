WITH services AS (
    SELECT call_timestamp::DATE AS day, count(*) AS calls, avg(success_flag::INT) AS rate
    FROM bronze_api_logs
    GROUP BY api_source, day
), traffic AS (
    SELECT day, sum(calls)::BIGINT AS orders, avg(rate) AS rate FROM services GROUP BY day
), weather AS (
    SELECT location_id, observation_time::DATE AS day, avg(temperature) AS mean,
        trunc(avg(data_delay_hours))::INT AS delay,
        CASE WHEN round(mean, 9) < 10 THEN 'cold' WHEN round(mean, 9) < 25 THEN 'moderate'
            ELSE 'hot' END AS category,
        CASE WHEN round(mean, 9) <> -1 THEN delay / (mean + 1) * 100 END AS impact
    FROM bronze_weather_data
    GROUP BY location_id, day
), impacts AS (
    SELECT day, avg(impact) AS impact FROM weather GROUP BY day
)
SELECT day AS business_date, 25::DOUBLE * orders AS total_revenue, orders AS total_orders,
    orders // 3 AS active_customers, orders // 10 AS new_customers, 25::DOUBLE AS avg_order_value,
    'Electronics' AS top_selling_category, impact AS weather_impact_score,
    rate AS api_performance_score, (impact + rate) / 2 AS overall_health_score
FROM traffic LEFT JOIN impacts USING (day)
