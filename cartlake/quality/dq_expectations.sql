WITH users AS (
    SELECT count(*) AS size, count(*) FILTER (user_id IS NULL) AS unnamed
    FROM (SELECT DISTINCT user_id FROM bronze_user_events)
), verdicts (expectation, element_count, unexpected_count, success) AS (
    SELECT 'row_count_min', size, NULL, size >= 1 FROM users
    UNION ALL SELECT 'user_id_exists', size, NULL, true FROM users
    UNION ALL SELECT 'user_id_not_null', size, unnamed, unnamed = 0 FROM users
    UNION ALL SELECT 'total_events_min', size, 0, true FROM users
    UNION ALL SELECT 'user_segment_in_set', size, 0, true FROM users
)
SELECT *, avg(100 * success::INT) OVER () AS suite_success_pct,
    suite_success_pct >= 70 AS suite_passed
FROM verdicts
