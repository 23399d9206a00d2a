WITH tallies (rule_name, checked_rows, good_rows) AS (
    SELECT 'event_id_format', count(event_id),
        count(*) FILTER (regexp_full_match(event_id, 'evt_[0-9]{5}'))
    FROM bronze_user_events
    UNION ALL
    SELECT 'user_id_range', count(user_id),
        count(*) FILTER (regexp_full_match(user_id, '0*([1-9][0-9]{0,2}|1000)'))
    FROM bronze_user_events
    UNION ALL
    SELECT 'product_id_range', count(product_id),
        count(*) FILTER (regexp_full_match(product_id, '0*([1-9][0-9]{0,2}|1000)'))
    FROM bronze_user_events
    UNION ALL
    SELECT 'event_type_allowed', count(event_type),
        count(*) FILTER (event_type IN ('click', 'purchase', 'view'))
    FROM bronze_user_events
    UNION ALL
    SELECT 'timestamp_readable', count(*), count(event_timestamp) FROM bronze_user_events
)
SELECT rule_name, checked_rows, checked_rows - good_rows AS failed_rows,
    100 * good_rows / nullif(checked_rows, 0) AS accuracy_pct,
    failed_rows * 1000 <= checked_rows AS passed
FROM tallies
