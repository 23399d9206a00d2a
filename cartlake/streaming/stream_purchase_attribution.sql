WITH accepted AS (
    SELECT *
    FROM bronze_user_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
        AND floor(epoch(ingestion_timestamp)) - floor(epoch(event_timestamp)) <= 48 * 3600
), purchases AS (
    SELECT DISTINCT event_id, user_id, product_id, event_timestamp AS purchase_time
    FROM accepted
    WHERE event_type = 'purchase'
), views AS (
    SELECT DISTINCT user_id, product_id, event_timestamp AS view_time
    FROM accepted
    WHERE event_type = 'view'
)
SELECT p.*, count(view_time) AS view_count, max(view_time) AS last_view_time,
    (epoch_us(purchase_time) - epoch_us(last_view_time)) // 1000000 AS seconds_to_purchase
FROM purchases p
LEFT JOIN views v ON p.user_id = v.user_id AND p.product_id = v.product_id
    AND view_time BETWEEN purchase_time - INTERVAL 1 HOUR AND purchase_time
GROUP BY event_id, p.user_id, p.product_id, purchase_time
