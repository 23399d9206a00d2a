WITH valid AS (
    SELECT lower(trim(event_id, ' ')) AS id, ingestion_timestamp, event_timestamp,
        ltrim(trim(user_id, ' '), '0') AS account, lower(trim(event_type, ' ')) AS kind,
        ltrim(trim(product_id, ' '), '0') AS product, event_value, session_id
    FROM bronze_user_events
    WHERE regexp_full_match(id, 'evt_[0-9]{5,}') AND kind IN ('click', 'purchase', 'view')
        AND event_timestamp IS NOT NULL AND regexp_full_match(account, '[0-9]+')
        AND (product IS NULL OR regexp_full_match(product, '[0-9]+'))
), written (table_name, sources, flagged) AS (
    SELECT 'silver_events_clean', count(*) OVER (PARTITION BY id),
        session_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM bronze_user_sessions s WHERE s.session_id = valid.session_id)
    FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY ingestion_timestamp DESC, event_timestamp DESC, account DESC, kind DESC,
            product DESC NULLS LAST, event_value DESC NULLS LAST, session_id DESC NULLS LAST) = 1
    UNION ALL
    SELECT 'silver_user_sessions', count(*) OVER (PARTITION BY session_id),
        NOT coalesce(end_time >= start_time AND page_views > 0, false)
    FROM bronze_user_sessions
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY session_id
        ORDER BY end_time IS NULL, ingestion_timestamp DESC, end_time DESC NULLS LAST,
            start_time DESC NULLS LAST, page_views DESC NULLS LAST) = 1
    UNION ALL
    SELECT 'silver_product_metrics', count(*),
        min(metric_value) OVER metric < max(metric_value) OVER metric
            AND abs(metric_value - avg(metric_value) OVER metric)
                > 3 * stddev_samp(metric_value) OVER metric
    FROM (
        SELECT *, regexp_replace(lower(trim(metric_name, ' ')), '[ -]', '_', 'g') AS name
        FROM bronze_product_metrics)
    WHERE name <> '' AND product_id IS NOT NULL AND metric_value IS NOT NULL
        AND recorded_at IS NOT NULL
    GROUP BY product_id, name, recorded_at, metric_value
    WINDOW metric AS (PARTITION BY name)
    UNION ALL
    SELECT 'silver_customer_behavior', sources,
        min(score) OVER same < max(score) OVER same
            AND abs(score - avg(score) OVER same) > 3 * stddev_samp(score) OVER same
    FROM (
        SELECT lower(trim(behavior_type, ' ')) AS kind, count(*) AS sources,
            count(DISTINCT (behavior_data, recorded_at))
                / count(DISTINCT recorded_at::DATE) AS score
        FROM bronze_customer_behavior
        WHERE kind <> '' AND customer_id IS NOT NULL AND recorded_at IS NOT NULL
        GROUP BY customer_id, kind)
    WINDOW same AS (PARTITION BY kind)
    UNION ALL
    SELECT 'silver_system_health', count(*), 4 * count(*) FILTER (NOT success_flag) > count(*)
    FROM bronze_api_logs
    WHERE api_source IS NOT NULL AND call_timestamp IS NOT NULL AND success_flag IS NOT NULL
    GROUP BY api_source, call_timestamp::DATE
    UNION ALL
    SELECT 'silver_logistics_impact', count(*), avg(data_delay_hours) > 24
    FROM bronze_weather_data
    WHERE location_id IS NOT NULL AND observation_time IS NOT NULL
    GROUP BY location_id, observation_time::DATE
), inputs (table_name, input_rows) AS (
    SELECT 'silver_events_clean', count(*) FROM bronze_user_events
    UNION ALL SELECT 'silver_user_sessions', count(*) FROM bronze_user_sessions
    UNION ALL SELECT 'silver_product_metrics', count(*) FROM bronze_product_metrics
    UNION ALL SELECT 'silver_customer_behavior', count(*) FROM bronze_customer_behavior
    UNION ALL SELECT 'silver_system_health', count(*) FROM bronze_api_logs
    UNION ALL SELECT 'silver_logistics_impact', count(*) FROM bronze_weather_data
)
SELECT table_name, input_rows, input_rows - coalesce(sum(sources), 0)::BIGINT AS rejected_rows,
    coalesce(sum(sources - 1), 0)::BIGINT AS merged_rows, count(sources) AS row_count,
    count(*) FILTER (flagged) AS flagged_rows
FROM inputs LEFT JOIN written USING (table_name)
GROUP BY table_name, input_rows
