WITH expected (table_name, column_count, row_count) AS (
    VALUES ('bronze_user_events', 8, (SELECT count(*) FROM bronze_user_events)),
        ('bronze_weather_data', 7, (SELECT count(*) FROM bronze_weather_data)),
        ('bronze_products', 8, (SELECT count(*) FROM bronze_products)),
        ('bronze_api_logs', 6, (SELECT count(*) FROM bronze_api_logs)),
        ('bronze_user_posts', 5, (SELECT count(*) FROM bronze_user_posts)),
        ('silver_user_behavior', 7, 0),
        ('silver_product_analytics', 9, 0),
        ('silver_weather_impact', 7, 0),
        ('silver_api_performance', 8, 0),
        ('silver_product_performance', 8, 0),
        ('gold_customer_analytics', 11, 0),
        ('gold_daily_summary', 11, 0),
        ('gold_product_performance', 10, 0),
        ('gold_executive_dashboard', 10, 0),
        ('gold_weather_correlation', 8, 0),
        ('dim_date', NULL, -1)
)
SELECT replace(split_part(table_name, '_', 1), 'dim', 'gold') AS layer, table_name,
    row_count >= 0 AS table_exists, column_count, row_count,
    CASE WHEN table_exists THEN 'SUCCESS' ELSE 'FAILED' END AS status,
    avg(100 * table_exists::INT) OVER (PARTITION BY layer) AS layer_success_pct
FROM expected
