WITH records (table_name, key, content) AS (
    SELECT 'bronze_user_events', event_id,
        json_array(user_id, event_type, product_id, event_timestamp, event_value, session_id)
    FROM bronze_user_events
    UNION ALL
    SELECT 'bronze_api_logs', log_id,
        json_array(api_source, response_time_ms, success_flag, call_timestamp)
    FROM bronze_api_logs
    UNION ALL
    SELECT 'bronze_user_posts', post_id::VARCHAR, json_array(user_id, title, created_timestamp)
    FROM bronze_user_posts
    UNION ALL
    SELECT 'bronze_user_sessions', session_id,
        json_array(user_id, start_time, end_time, page_views, source_system)
    FROM bronze_user_sessions
    UNION ALL
    SELECT 'bronze_products', product_id::VARCHAR,
        json_array(title, price, category, rating_score, rating_count, ingestion_date)
    FROM bronze_products
), keys AS (
    SELECT table_name, key, count(*) AS n, count(DISTINCT content) AS variants
    FROM records
    GROUP BY table_name, key
), checked AS (
    SELECT unnest(['bronze_user_events', 'bronze_api_logs', 'bronze_user_posts',
        'bronze_user_sessions', 'bronze_products']) AS table_name
)
SELECT table_name, coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
    coalesce(sum(n) FILTER (key IS NOT NULL), 0)::BIGINT AS keyed_rows,
    count(key) AS distinct_keys, keyed_rows - distinct_keys AS duplicate_rows,
    count(key) FILTER (variants > 1) AS conflicting_keys,
    coalesce(100 * duplicate_rows / nullif(keyed_rows, 0), 0) AS duplicate_pct,
    duplicate_pct < 0.1 AS passed
FROM checked LEFT JOIN keys USING (table_name)
GROUP BY table_name
