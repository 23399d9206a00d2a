WITH records AS (
    SELECT *, CASE WHEN json_valid(behavior_data) THEN behavior_data::JSON END AS body,
        json_extract(body, '$.items[*]') AS items
    FROM bronze_customer_behavior
), elements AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM records
)
SELECT customer_id, behavior_type, recorded_at, body ->> '$.device.channel' AS channel,
    place::INT AS item_no, item ->> '$.product_id' AS product_id,
    CASE WHEN json_type(item, '$.quantity') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(item ->> '$.quantity' AS INT) END AS quantity
FROM elements
