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
), ranked AS (
    SELECT *, row_number() OVER (
        ORDER BY views DESC, product_id, title, category, rating_score) AS revenue_rank
    FROM records
)
SELECT product_id, title AS product_name, category, revenue_rank,
    row_number() OVER (
        ORDER BY rate DESC, product_id, title, category, rating_score, revenue_rank
    ) AS conversion_rank,
    rating_score AS customer_satisfaction, 'In Stock' AS inventory_status,
    100 * rate AS price_optimization_score,
    CASE WHEN rate < 0.1 THEN 'Discount' WHEN rate > 0.5 THEN 'Promote'
        ELSE 'Monitor' END AS recommended_action
FROM ranked
