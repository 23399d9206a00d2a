SELECT CASE WHEN regexp_full_match(checked_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
        THEN try_cast(checked_at AS TIMESTAMP)::DATE END AS run_date,
    count(*) AS total_checks, count(*) FILTER (quality_score) AS passed_checks,
    total_checks - passed_checks AS failed_checks,
    100 * passed_checks / total_checks AS success_rate_pct,
    success_rate_pct >= 70 AS meets_threshold,
    coalesce(string_agg(DISTINCT dataset, ',' ORDER BY dataset) FILTER (quality_score IS NOT TRUE),
        '') AS failed_datasets
FROM quality_lineage
GROUP BY run_date
