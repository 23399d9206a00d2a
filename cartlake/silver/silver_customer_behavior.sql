WITH records AS (
    SELECT DISTINCT customer_id, lower(trim(behavior_type, ' ')) AS behavior_type, behavior_data,
        recorded_at
    FROM bronze_customer_behavior
    WHERE trim(behavior_type, ' ') <> '' AND customer_id IS NOT NULL AND recorded_at IS NOT NULL
), scores AS (
    SELECT customer_id, behavior_type, count(*) AS record_count,
        count(DISTINCT recorded_at::DATE) AS active_days, max(recorded_at::DATE) AS recorded_date,
        record_count / active_days AS behavior_score
    FROM records
    GROUP BY customer_id, behavior_type
)
SELECT *,
    CASE WHEN behavior_score >= 5 THEN 'high' WHEN behavior_score >= 2 THEN 'medium'
        ELSE 'low' END AS behavior_category,
    min(behavior_score) OVER kind < max(behavior_score) OVER kind
        AND abs(behavior_score - avg(behavior_score) OVER kind)
            > 3 * stddev_samp(behavior_score) OVER kind AS is_anomaly
FROM scores
WINDOW kind AS (PARTITION BY behavior_type)
