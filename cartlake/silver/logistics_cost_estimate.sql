WITH readings AS (
    SELECT *, observation_time::DATE AS day, lower(weather_condition) AS condition
    FROM bronze_weather_data
    WHERE location_id IS NOT NULL AND observation_time IS NOT NULL
), days AS (
    SELECT location_id, day, location_id || '_' || day AS impact_id,
        avg(data_delay_hours) AS delay, max(observation_time) AS recorded_at,
        CASE WHEN delay <= 6 THEN 'low' WHEN delay <= 24 THEN 'medium'
            WHEN delay > 24 THEN 'high' END AS severity
    FROM readings
    GROUP BY location_id, day
), prevailing AS (
    SELECT location_id, day, condition
    FROM readings
    WHERE condition IS NOT NULL
    GROUP BY location_id, day, condition
    QUALIFY row_number() OVER (PARTITION BY location_id, day ORDER BY count(*) DESC, condition) = 1
), degraded AS (
    SELECT call_timestamp::DATE AS day, api_source
    FROM bronze_api_logs
    WHERE api_source IS NOT NULL
    GROUP BY day, api_source
    HAVING 10 * count(*) FILTER (NOT success_flag) > count(success_flag)
), sales AS (
    SELECT event_timestamp::DATE AS day, count(*) AS orders, sum(event_value) AS revenue
    FROM bronze_user_events
    WHERE event_type = 'purchase'
    GROUP BY day
), exposure AS (
    SELECT *, count(*) OVER (PARTITION BY day) AS locations,
        CASE WHEN delay < 0 THEN 0 ELSE delay END AS wait,
        (SELECT count(*) FROM degraded d WHERE d.day = days.day)::INT AS services
    FROM days LEFT JOIN prevailing USING (location_id, day) LEFT JOIN sales USING (day)
)
SELECT impact_id, location_id, day AS impact_date, condition AS impact_type, severity,
    delay AS delay_hours, services AS degraded_services,
    coalesce(orders, 0) / locations AS exposed_orders,
    greatest(coalesce(revenue, 0), 0) / locations AS exposed_revenue,
    exposed_orders * wait * 0.25 + exposed_revenue * least(wait / 24 * 0.05, 1)
        + services * 200 / locations AS estimated_cost,
    round(wait * 60 + services * 30)::BIGINT AS resolution_minutes
FROM exposure
