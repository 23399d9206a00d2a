SELECT api_source AS system_name, call_timestamp::DATE AS recorded_date,
    'error_rate' AS metric_name, count(*) FILTER (NOT success_flag) / count(*) AS metric_value,
    CASE WHEN metric_value <= 0.1 THEN 'healthy' WHEN metric_value <= 0.25 THEN 'warning'
        ELSE 'critical' END AS status,
    0.1::DOUBLE AS alert_threshold, max(call_timestamp) AS recorded_at
FROM bronze_api_logs
WHERE api_source IS NOT NULL AND call_timestamp IS NOT NULL AND success_flag IS NOT NULL
GROUP BY system_name, recorded_date
