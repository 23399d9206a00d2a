WITH weather AS (
    SELECT location_id, observation_time::DATE AS day, round(avg(temperature), 9) AS warmth,
        round(avg(wind_speed), 9) AS wind
    FROM bronze_weather_data
    WHERE location_id IS NOT NULL AND temperature IS NOT NULL AND wind_speed IS NOT NULL
    GROUP BY location_id, day
), sales AS (
    SELECT event_timestamp::DATE AS day, count(*) FILTER (event_type = 'purchase') AS orders
    FROM bronze_user_events
    GROUP BY day
)
SELECT location_id, count(*) AS day_count,
    CASE WHEN count(*) >= 3 AND count(DISTINCT orders) > 1 AND count(DISTINCT warmth) > 1
        THEN corr(warmth, orders) END AS temperature_correlation,
    CASE WHEN count(*) >= 3 AND count(DISTINCT orders) > 1 AND count(DISTINCT wind) > 1
        THEN corr(wind, orders) END AS wind_correlation
FROM weather JOIN sales USING (day)
GROUP BY location_id
