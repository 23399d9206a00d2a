WITH orders AS (
    SELECT *, event_timestamp::DATE AS day,
        CASE WHEN regexp_full_match(product_id, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(product_id) AS BIGINT) END AS id
    FROM bronze_user_events
    WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL
), states AS (
    SELECT *, changed_at::DATE AS day
    FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY change_seq DESC) = 1
), categories AS (
    SELECT product_id AS id, category
    FROM bronze_products
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY ingestion_timestamp DESC, category DESC NULLS LAST) = 1
), labelled AS (
    SELECT user_id, event_value, strftime(o.day, '%Y-%m') AS order_month,
        coalesce(CASE WHEN change_type <> 'delete' THEN segment END, 'unknown') AS segment,
        coalesce(category, 'unknown') AS category
    FROM orders o
    ASOF LEFT JOIN states s ON user_id = customer_id AND o.day >= s.day
    LEFT JOIN categories USING (id)
)
SELECT (3 - bit_count(grouping(order_month, segment, category)))::INT AS detail_level,
    order_month, segment, category, count(*) AS total_orders,
    coalesce(sum(event_value), 0) AS total_revenue, count(DISTINCT user_id) AS unique_customers
FROM labelled
GROUP BY ROLLUP (order_month, segment, category)
