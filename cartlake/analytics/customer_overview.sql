WITH customers AS (
    SELECT customer_id, customer_name, segment
    FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) = 1
        AND change_type <> 'delete'
), orders AS (
    SELECT *, user_id AS customer_id,
        CASE WHEN regexp_full_match(product_id, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(product_id) AS BIGINT) END AS id
    FROM bronze_user_events
    WHERE event_type = 'purchase'
), spending AS (
    SELECT customer_id, count(*) AS n, sum(event_value) AS spent,
        max(event_timestamp::DATE) AS last_order_date
    FROM orders
    GROUP BY customer_id
), categories AS (
    SELECT product_id AS id, category
    FROM bronze_products
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY ingestion_timestamp DESC, category DESC NULLS LAST) = 1
), favorites AS (
    SELECT customer_id, category
    FROM orders JOIN categories USING (id)
    WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1
)
SELECT customer_id, customer_name, segment, coalesce(n, 0) AS total_orders,
    coalesce(spent, 0) AS total_spent, last_order_date, category AS favorite_category,
    (SELECT count(DISTINCT post_id) FROM bronze_user_posts WHERE user_id::VARCHAR = customer_id)
        AS post_count
FROM customers LEFT JOIN spending USING (customer_id) LEFT JOIN favorites USING (customer_id)
