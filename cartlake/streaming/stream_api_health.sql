SELECT api_source, date_trunc('hour', call_timestamp) AS window_start, count(*) AS total_calls,
    count(*) FILTER (NOT success_flag) AS error_count,
    error_count / nullif(count(success_flag), 0) AS error_rate,
    avg(response_time_ms) AS avg_response_time_ms, max(response_time_ms) AS max_response_time_ms,
    CASE WHEN error_rate IS NULL THEN 'unknown' WHEN error_rate <= 0.1 THEN 'healthy'
        WHEN error_rate <= 0.25 THEN 'warning' ELSE 'critical' END AS status
FROM bronze_api_logs
WHERE api_source IS NOT NULL
    AND floor(epoch(ingestion_timestamp)) - floor(epoch(call_timestamp)) <= 48 * 3600
GROUP BY api_source, window_start
