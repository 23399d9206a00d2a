WITH orders AS (
    SELECT *, CASE WHEN regexp_full_match(product_id, ' *[+-]?[0-9]+ *')
        THEN try_cast(trim(product_id) AS BIGINT) END AS id
    FROM bronze_user_events
    WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL
), catalog AS (
    SELECT product_id AS id, ingestion_timestamp AS listed_at, category, price
    FROM bronze_products
    QUALIFY row_number() OVER (
        PARTITION BY id, listed_at ORDER BY category DESC NULLS LAST, price DESC NULLS LAST) = 1
), priced AS (
    SELECT o.*, category, price
    FROM orders o ASOF LEFT JOIN catalog c ON o.id = c.id AND event_timestamp >= listed_at
)
SELECT strftime(event_timestamp, '%Y-%m') AS order_month, category,
    row_number() OVER (
        PARTITION BY order_month, category ORDER BY count(*) DESC, id)::INT AS sales_rank,
    id AS product_id, count(*) AS total_orders, coalesce(sum(price), 0) AS list_revenue
FROM priced
WHERE category IS NOT NULL
GROUP BY order_month, category, id
QUALIFY sales_rank <= 5
