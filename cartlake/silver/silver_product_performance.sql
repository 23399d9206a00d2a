SELECT product_id::VARCHAR AS product_key, title AS product_name,
    CASE WHEN price < 50 THEN 'Low' WHEN price < 200 THEN 'Medium' ELSE 'High' END AS price_tier,
    upper(replace(category, 'ß', 'SS')) AS category_std, avg(rating_score) AS popularity_score,
    CASE WHEN round(popularity_score, 9) >= 4.5 THEN 'Excellent'
        WHEN round(popularity_score, 9) >= 3.5 THEN 'Good' ELSE 'Average' END AS quality_rating,
    max(ingestion_date) AS last_updated
FROM bronze_products
GROUP BY product_id, title, category, price
