WITH earlier AS (
    SELECT *
    FROM bronze_products
    WHERE product_id IS NOT NULL AND ingestion_timestamp::DATE < DATE '2025-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY ingestion_timestamp DESC, category DESC NULLS LAST, title DESC NULLS LAST,
            price DESC NULLS LAST) = 1
), later AS (
    SELECT *
    FROM bronze_products
    WHERE product_id IS NOT NULL AND ingestion_timestamp::DATE < DATE '2025-02-01'
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY ingestion_timestamp DESC, category DESC NULLS LAST, title DESC NULLS LAST,
            price DESC NULLS LAST) = 1
)
SELECT n.product_id, CASE WHEN o.product_id IS NULL THEN 'added' ELSE 'changed' END AS change_kind,
    o.title AS old_title, n.title AS new_title, o.category AS old_category,
    n.category AS new_category, o.price AS old_price, n.price AS new_price
FROM later n LEFT JOIN earlier o ON n.product_id = o.product_id
WHERE o.product_id IS NULL OR o.title IS DISTINCT FROM n.title
    OR o.category IS DISTINCT FROM n.category OR o.price IS DISTINCT FROM n.price
