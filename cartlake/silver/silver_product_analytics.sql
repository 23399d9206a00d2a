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
)
SELECT product_id, title AS product_name, category, price AS current_price,
    rating_score AS avg_rating, views AS total_views, purchases AS total_purchases,
    rate AS conversion_rate
FROM records
