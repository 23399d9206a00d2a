WITH columns (column_name, value_count, filled) AS (
    SELECT 'event_id', count(*), count(event_id) FROM bronze_user_events
    UNION ALL SELECT 'user_id', count(*), count(user_id) FROM bronze_user_events
    UNION ALL SELECT 'event_type', count(*), count(event_type) FROM bronze_user_events
    UNION ALL SELECT 'event_timestamp', count(*), count(event_timestamp) FROM bronze_user_events
    UNION ALL SELECT 'product_id', count(*), count(product_id) FROM bronze_user_events
), scopes AS (
    SELECT * FROM columns
    UNION ALL SELECT 'overall', sum(value_count)::BIGINT, sum(filled)::BIGINT FROM columns
)
SELECT column_name, value_count, value_count - filled AS null_count,
    coalesce(100 * null_count / nullif(value_count, 0), 0) AS null_pct,
    column_name NOT IN ('product_id', 'overall') AS is_critical,
    CASE WHEN is_critical THEN null_count = 0 ELSE null_pct < 5 END AS passed
FROM scopes
