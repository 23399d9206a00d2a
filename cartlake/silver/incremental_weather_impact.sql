SELECT location_id, observation_time::DATE AS date, count(*) AS reading_count,
    avg(temperature) AS avg_temperature, trunc(avg(data_delay_hours))::INT AS delivery_delay_hours,
    count(DISTINCT strftime(ingestion_timestamp, '%Y-%m'))::INT AS load_count,
    max(strftime(ingestion_timestamp, '%Y-%m')) AS last_load
FROM bronze_weather_data
GROUP BY location_id, date
