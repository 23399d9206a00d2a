WITH weather AS (
    SELECT location_id, observation_time::DATE AS day, avg(temperature) AS mean,
        trunc(avg(data_delay_hours))::INT AS delay,
        CASE WHEN round(mean, 9) < 10 THEN 'cold' WHEN round(mean, 9) < 25 THEN 'moderate'
            ELSE 'hot' END AS category,
        CASE WHEN round(mean, 9) <> -1 THEN delay / (mean + 1) * 100 END AS impact
    FROM bronze_weather_data
    GROUP BY location_id, day
)
SELECT concat_ws('_', location_id, day) AS correlation_id, location_id,
    category AS weather_condition, mean AS avg_temperature, impact AS sales_impact_percentage,
    100 - impact AS optimal_weather_score, day AS business_date
FROM weather
