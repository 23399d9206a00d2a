WITH activity AS (
    SELECT user_id, product_id, event_timestamp::DATE AS day, event_type,
        CASE WHEN regexp_full_match(product_id, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(product_id) AS BIGINT) END AS id,
        count(*) AS activity_count,
        coalesce(sum(event_value) FILTER (event_type = 'purchase'), 0) AS revenue
    FROM bronze_user_events
    WHERE event_timestamp IS NOT NULL
    GROUP BY user_id, product_id, day, event_type
), states AS (
    SELECT *, changed_at::DATE AS day
    FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY change_seq DESC) = 1
)
SELECT user_id AS customer_id, product_id, strftime(a.day, '%Y%m%d')::INT AS date_key,
    event_type AS activity_type, coalesce(change_type <> 'delete', false) AS has_customer,
    coalesce(id IN (SELECT product_id FROM bronze_products), false) AS has_product,
    CASE WHEN change_type <> 'delete' THEN segment END AS segment, activity_count, revenue
FROM activity a ASOF LEFT JOIN states s ON user_id = s.customer_id AND a.day >= s.day
