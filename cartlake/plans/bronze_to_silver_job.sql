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
), weather AS (
    SELECT location_id, observation_time::DATE AS day, avg(temperature) AS mean,
        trunc(avg(data_delay_hours))::INT AS delay,
        CASE WHEN round(mean, 9) < 10 THEN 'cold' WHEN round(mean, 9) < 25 THEN 'moderate'
            ELSE 'hot' END AS category,
        CASE WHEN round(mean, 9) <> -1 THEN delay / (mean + 1) * 100 END AS impact
    FROM bronze_weather_data
    GROUP BY location_id, day
), totals (table_name, row_count, total) AS (
    SELECT 'silver_user_behavior', count(*), sum(products)
    FROM (SELECT count(DISTINCT product_id) AS products FROM bronze_user_events GROUP BY user_id)
    UNION ALL
    SELECT 'silver_product_analytics', count(*), sum(views) FROM records
    UNION ALL
    SELECT 'silver_weather_impact', count(*), sum(delay) FROM weather
    UNION ALL
    SELECT 'silver_api_performance', count(DISTINCT (api_source, call_timestamp::DATE)),
        count(*) FILTER (NOT success_flag)
    FROM bronze_api_logs
    UNION ALL
    SELECT 'silver_product_performance', count(*), count(*) FILTER (price < 50)
    FROM (SELECT DISTINCT product_id, title, category, price FROM bronze_products)
)
SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS control_total FROM totals
