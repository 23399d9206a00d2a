SELECT product_id::VARCHAR AS product_id, title AS product_name, category, price,
    min(ingestion_date) OVER (PARTITION BY product_id) AS created_date,
    ingestion_timestamp::DATE >= DATE '2025-01-30' AS is_active
FROM bronze_products
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY ingestion_timestamp DESC, category DESC NULLS LAST, title DESC NULLS LAST,
        price DESC NULLS LAST) = 1
