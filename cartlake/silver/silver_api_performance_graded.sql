SELECT api_source, call_timestamp::DATE AS date, count(*) AS total_calls,
    avg(response_time_ms) AS avg_response_time_ms,
    count(*) FILTER (NOT success_flag) AS error_count,
    count(*) FILTER (success_flag) / count(*) AS success_rate,
    CASE WHEN success_rate >= 0.99 THEN 'A+' WHEN success_rate >= 0.95 THEN 'A'
        WHEN success_rate >= 0.9 THEN 'B' ELSE 'C' END AS performance_grade
FROM bronze_api_logs
GROUP BY api_source, date
