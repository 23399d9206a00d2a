WITH outcomes (table_name, rule_name, holds) AS (
    SELECT 'bronze_user_events', 'purchase_has_amount', list(event_value IS NOT NULL)
    FROM bronze_user_events WHERE event_type = 'purchase'
    UNION ALL
    SELECT 'bronze_products', 'price_positive', list(price > 0) FROM bronze_products
    UNION ALL
    SELECT 'bronze_products', 'rating_on_scale', list(rating_score >= 1 AND rating_score <= 5)
    FROM bronze_products
    UNION ALL
    SELECT 'bronze_products', 'rating_count_not_negative', list(rating_count >= 0)
    FROM bronze_products
    UNION ALL
    SELECT 'bronze_weather_data', 'temperature_possible',
        list(temperature >= -90 AND temperature <= 60)
    FROM bronze_weather_data
    UNION ALL
    SELECT 'bronze_weather_data', 'wind_speed_possible',
        list(wind_speed >= 0 AND wind_speed <= 120)
    FROM bronze_weather_data
    UNION ALL
    SELECT 'bronze_weather_data', 'delay_within_limit',
        list(data_delay_hours >= 0 AND data_delay_hours <= 48)
    FROM bronze_weather_data
    UNION ALL
    SELECT 'bronze_api_logs', 'response_time_positive', list(response_time_ms > 0)
    FROM bronze_api_logs
    UNION ALL
    SELECT 'bronze_user_sessions', 'page_views_not_negative', list(page_views >= 0)
    FROM bronze_user_sessions
    UNION ALL
    SELECT 'bronze_user_sessions', 'end_not_before_start', list(end_time >= start_time)
    FROM bronze_user_sessions
)
SELECT table_name, rule_name,
    coalesce(list_count(holds), 0) AS checked_rows,
    coalesce(len([held FOR held IN holds IF NOT held]), 0) AS failed_rows,
    100 * (checked_rows - failed_rows) / nullif(checked_rows, 0) AS accuracy_pct,
    failed_rows * 1000 <= checked_rows AS passed
FROM outcomes
