WITH published (table_name, type, columns) AS (
    VALUES ('bronze_user_events', 'string', ['event_id', 'user_id', 'event_type', 'product_id']),
        ('bronze_user_events', 'timestamp', ['event_timestamp', 'ingestion_timestamp']),
        ('bronze_user_posts', 'int', ['post_id', 'user_id']),
        ('bronze_user_posts', 'string', ['title']),
        ('bronze_user_posts', 'timestamp', ['created_timestamp', 'ingestion_timestamp']),
        ('bronze_user_sessions', 'string',
            ['session_id', 'user_id', 'source_system', 'session_quality']),
        ('bronze_user_sessions', 'int', ['duration_minutes', 'page_views']),
        ('bronze_user_sessions', 'boolean', ['converted']),
        ('bronze_user_sessions', 'timestamp', ['session_start', 'ingestion_timestamp'])
), expected AS (
    SELECT table_name, unnest(columns) AS column_name, type AS expected_type FROM published
), actual AS (
    SELECT table_name, column_name,
        CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(split_part(data_type, ' ', 1)) END AS actual_type
    FROM information_schema.columns
    WHERE table_name IN (SELECT table_name FROM published)
), unfit (table_name, column_name, unfit_rows) AS (
    SELECT 'bronze_user_posts', 'post_id', count(post_id) - count(try_cast(post_id AS INT))
    FROM bronze_user_posts
    UNION ALL
    SELECT 'bronze_user_posts', 'user_id', count(user_id) - count(try_cast(user_id AS INT))
    FROM bronze_user_posts
)
SELECT table_name, column_name, expected_type, actual_type,
    CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'unexpected'
        WHEN expected_type <> actual_type THEN 'type_mismatch' ELSE 'ok' END AS status,
    unfit_rows, bool_and(status = 'ok') OVER (PARTITION BY table_name) AS schema_match
FROM expected
FULL JOIN actual USING (table_name, column_name)
LEFT JOIN unfit USING (table_name, column_name)
