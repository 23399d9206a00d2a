WITH children (relation_name, pointer) AS (
    SELECT 'events_product', product_id FROM bronze_user_events
    UNION ALL SELECT 'metrics_product', product_id FROM bronze_product_metrics
    UNION ALL SELECT 'events_customer', user_id FROM bronze_user_events
    UNION ALL SELECT 'events_session', session_id FROM bronze_user_events
    UNION ALL SELECT 'posts_customer', user_id::VARCHAR FROM bronze_user_posts
), parents (kind, key) AS (
    SELECT 'product', product_id::VARCHAR FROM bronze_products
    UNION SELECT 'customer', customer_id FROM customer_changes
    UNION SELECT 'session', session_id FROM bronze_user_sessions
), targets AS (
    SELECT *, split_part(relation_name, '_', 2) AS kind,
        CASE WHEN kind <> 'product' THEN pointer
            WHEN regexp_full_match(pointer, ' *[+-]?[0-9]+ *')
                THEN try_cast(trim(pointer) AS BIGINT)::VARCHAR END AS key
    FROM children
), judged AS (
    SELECT relation_name, pointer, p.key IS NULL AS orphaned
    FROM targets t LEFT JOIN parents p ON t.kind = p.kind AND t.key = p.key
), relations AS (
    SELECT unnest(['events_product', 'metrics_product', 'events_customer', 'events_session',
        'posts_customer']) AS relation_name
)
SELECT relation_name, count(pointer) AS checked_rows,
    count(pointer) FILTER (orphaned) AS orphan_rows,
    count(DISTINCT pointer) FILTER (orphaned) AS orphan_keys, orphan_rows = 0 AS passed
FROM relations LEFT JOIN judged USING (relation_name)
GROUP BY relation_name
