WITH activity AS (
    SELECT CASE WHEN regexp_full_match(product_id, ' *[+-]?[0-9]+ *')
        THEN try_cast(trim(product_id) AS BIGINT) END AS id,
        count(*) FILTER (event_type = 'view') AS views,
        count(*) FILTER (event_type = 'purchase') AS purchases
    FROM bronze_user_events
    GROUP BY id
), records AS (
    SELECT p.*, coalesce(views, 0) AS views, coalesce(purchases, 0) AS purchases,
        CASE WHEN views > 0 THEN purchases / views ELSE 0 END AS rate
    FROM bronze_products p LEFT JOIN activity ON product_id = id
), users AS (
    SELECT DISTINCT user_id FROM bronze_user_events
), sizes (datasets, observed) AS (
    SELECT ['bronze_user_events'], count(*) FROM bronze_user_events
    UNION ALL
    SELECT ['bronze_products', 'silver_product_analytics', 'gold_product_performance'], count(*)
    FROM bronze_products
    UNION ALL
    SELECT ['bronze_weather_data'], count(*) FROM bronze_weather_data
    UNION ALL
    SELECT ['bronze_api_logs'], count(*) FROM bronze_api_logs
    UNION ALL
    SELECT ['silver_user_behavior', 'gold_customer_analytics'], count(*) FROM users
    UNION ALL
    SELECT ['silver_weather_impact', 'gold_weather_correlation'],
        count(DISTINCT (location_id, observation_time::DATE))
    FROM bronze_weather_data
    UNION ALL
    SELECT ['silver_api_performance'], count(DISTINCT (api_source, call_timestamp::DATE))
    FROM bronze_api_logs
    UNION ALL
    SELECT ['gold_daily_summary'], count(DISTINCT [call_timestamp::DATE]) FROM bronze_api_logs
    UNION ALL
    SELECT ['silver_product_performance'], count(DISTINCT (product_id, title, category, price))
    FROM bronze_products
    UNION ALL
    SELECT ['gold_executive_dashboard'], 1
), offenders (dataset, observed) AS (
    SELECT 'silver_user_behavior_nulls', count(*) FROM users WHERE user_id IS NULL
    UNION ALL
    SELECT 'silver_user_behavior_positive_events', 0
    UNION ALL
    SELECT 'silver_product_analytics_conversion_rate', count(*) FROM records WHERE rate > 1
    UNION ALL
    SELECT 'silver_product_analytics_logic', count(*) FROM records WHERE purchases > views
), checks (dataset, observed, passed) AS (
    SELECT unnest(datasets), observed, observed > 0 FROM sizes
    UNION ALL
    SELECT dataset, observed, observed = 0 FROM offenders
)
SELECT dataset, split_part(dataset, '_', 1) AS layer, observed, passed FROM checks
