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
)
SELECT impact_id, condition AS impact_type, severity,
    coalesce((SELECT list(api_source ORDER BY api_source) FROM degraded d WHERE d.day = days.day),
        []) AS affected_systems,
    recorded_at
FROM days LEFT JOIN prevailing USING (location_id, day)
