SELECT api_source, call_timestamp::DATE AS date, count(*) AS total_calls,
    avg(response_time_ms) AS avg_response_time_ms, avg(success_flag::INT) AS success_rate,
    count(*) FILTER (NOT success_flag) AS error_count,
    CASE WHEN success_rate >= 0.9 THEN 'Good' ELSE 'Poor' END AS performance_grade
FROM bronze_api_logs
GROUP BY api_source, date
