WITH user_days AS (
    SELECT DISTINCT user_id, event_timestamp::DATE AS day
    FROM bronze_user_events
    WHERE event_timestamp IS NOT NULL
), user_months AS (
    SELECT DISTINCT user_id, date_trunc('month', day)::DATE AS month FROM user_days
), stored (layer, partition_date, first_kept) AS (
    SELECT 'bronze', ingestion_timestamp::DATE, DATE '2024-12-01' FROM bronze_user_events
    UNION ALL SELECT 'silver', day, DATE '2023-03-01' FROM user_days
    UNION ALL SELECT 'gold', month, DATE '2018-03-01' FROM user_months
)
SELECT layer, partition_date, count(*) AS rows_before,
    count(*) FILTER (partition_date >= first_kept) AS rows_after
FROM stored
GROUP BY layer, partition_date
