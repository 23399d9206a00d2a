WITH named AS (
    SELECT * REPLACE (
        regexp_replace(lower(trim(metric_name, ' ')), '[ -]', '_', 'g') AS metric_name)
    FROM bronze_product_metrics
    WHERE metric_value IS NOT NULL AND trim(metric_name, ' ') <> ''
), measurements AS (
    SELECT DISTINCT product_id, metric_name, recorded_at, metric_value
    FROM named
    WHERE product_id IS NOT NULL AND recorded_at IS NOT NULL
)
SELECT *, split_part(metric_name, '_', 1) AS metric_category, recorded_at::DATE AS recorded_date,
    min(metric_value) OVER metric < max(metric_value) OVER metric
        AND abs(metric_value - avg(metric_value) OVER metric)
            > 3 * stddev_samp(metric_value) OVER metric AS is_outlier
FROM measurements
WINDOW metric AS (PARTITION BY metric_name)
