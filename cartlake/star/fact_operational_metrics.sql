WITH days AS (
    SELECT strftime(call_timestamp, '%Y%m%d')::INT AS date_key, api_source AS system_name,
        avg(success_flag::INT) AS rate, avg(response_time_ms) AS response,
        avg(floor(epoch(ingestion_timestamp)) - floor(epoch(call_timestamp))) AS delay
    FROM bronze_api_logs
    WHERE api_source IS NOT NULL AND call_timestamp IS NOT NULL
    GROUP BY date_key, system_name
), metrics (date_key, system_name, metric_name, metric_value, target, met) AS (
    SELECT date_key, system_name, 'success_rate', rate, 0.9, rate >= 0.9 FROM days
    UNION ALL
    SELECT date_key, system_name, 'avg_response_time_ms', response, 500, response <= 500 FROM days
    UNION ALL
    SELECT date_key, system_name, 'avg_delay_seconds', delay, 300, delay <= 300 FROM days
)
SELECT date_key, system_name, metric_name, metric_value, target::DOUBLE AS target_value,
    metric_value - target AS variance,
    CASE WHEN met IS NULL THEN 'unknown' WHEN met THEN 'met' ELSE 'missed' END AS status
FROM metrics
