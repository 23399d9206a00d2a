WITH delayed AS (
    SELECT *, floor(epoch(ingestion_timestamp)) - floor(epoch(event_timestamp)) AS delay
    FROM bronze_user_events
    WHERE event_timestamp IS NOT NULL
), routed AS (
    SELECT event_timestamp::DATE AS event_date, user_id,
        CASE WHEN event_type = 'purchase' THEN event_value END AS amount,
        CASE WHEN delay <= 3600 THEN 'on_time' WHEN delay <= 48 * 3600 THEN 'late'
            ELSE 'rejected' END AS route
    FROM delayed
), added AS (
    SELECT event_date, user_id FROM routed WHERE route = 'late'
    EXCEPT
    SELECT event_date, user_id FROM routed WHERE route = 'on_time'
)
SELECT event_date,
    count(*) FILTER (route = 'on_time') AS on_time_events,
    count(*) FILTER (route = 'late') AS late_events,
    count(*) FILTER (route = 'rejected') AS rejected_events,
    coalesce(sum(amount) FILTER (route = 'on_time'), 0) AS on_time_revenue,
    coalesce(sum(amount) FILTER (route = 'late'), 0) AS late_revenue,
    coalesce(sum(amount) FILTER (route = 'rejected'), 0) AS rejected_revenue,
    (SELECT count(user_id) FROM added WHERE added.event_date = routed.event_date) AS users_added
FROM routed
GROUP BY event_date
