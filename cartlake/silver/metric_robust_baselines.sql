WITH RECURSIVE named AS (
    SELECT * REPLACE (
        regexp_replace(lower(trim(metric_name, ' ')), '[ -]', '_', 'g') AS metric_name)
    FROM bronze_product_metrics
    WHERE metric_value IS NOT NULL AND trim(metric_name, ' ') <> ''
), kept AS (
    SELECT metric_name, metric_value AS x, 0 AS pass FROM named
    UNION ALL
    SELECT metric_name, x, pass + 1
    FROM kept
    WHERE pass < 10
    WINDOW metric AS (PARTITION BY metric_name)
    QUALIFY min(x) OVER metric = max(x) OVER metric
        OR abs(x - avg(x) OVER metric) <= 3 * stddev_samp(x) OVER metric
), passes AS (
    SELECT metric_name, pass, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS deviation,
        min(x) AS lowest, max(x) AS highest
    FROM kept
    GROUP BY metric_name, pass
)
SELECT metric_name, max(n) OVER metric AS total_values, n AS kept_values,
    (count(DISTINCT n) OVER metric - 1)::INT AS removal_rounds, mean AS baseline_mean,
    deviation AS baseline_stddev, lowest AS lowest_kept, highest AS highest_kept
FROM passes
WINDOW metric AS (PARTITION BY metric_name)
QUALIFY pass = 10
