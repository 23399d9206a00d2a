WITH reports AS (
    SELECT *
    FROM bronze_user_sessions
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY session_id
        ORDER BY end_time IS NULL, ingestion_timestamp DESC, end_time DESC, start_time DESC,
            page_views DESC, user_id DESC) = 1
), sessions AS (
    SELECT count(events.session_id) > 0 AS has_events,
        bool_and(events.user_id = reports.user_id) AS same_user,
        bool_and(event_timestamp >= start_time) AS no_event_before_start,
        bool_and(event_timestamp <= end_time) AS no_event_after_end,
        CASE WHEN has_events AND page_views >= 0
            THEN page_views <= count(*) END AS page_views_within_events
    FROM reports LEFT JOIN bronze_user_events events ON events.session_id = reports.session_id
    GROUP BY reports.session_id, page_views
), outcomes AS (
    UNPIVOT sessions ON COLUMNS(*) INTO NAME rule_name VALUE holds
), rules (rule_name) AS (
    VALUES ('has_events'), ('same_user'), ('no_event_before_start'), ('no_event_after_end'),
        ('page_views_within_events')
)
SELECT rule_name, count(holds) AS checked_rows, count(*) FILTER (NOT holds) AS failed_rows,
    100 * (checked_rows - failed_rows) / nullif(checked_rows, 0) AS accuracy_pct,
    failed_rows * 1000 <= checked_rows AS passed
FROM rules LEFT JOIN outcomes USING (rule_name)
GROUP BY rule_name
