SELECT api_source, strftime(call_timestamp, '%Y-%m') AS call_month,
    list_sort(list(response_time_ms)) AS sorted_times
FROM bronze_api_logs
WHERE api_source IS NOT NULL AND call_timestamp IS NOT NULL AND response_time_ms >= 0
GROUP BY api_source, call_month
