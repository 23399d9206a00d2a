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
), goods AS (
    SELECT event_timestamp::DATE AS day,
        sum(CASE WHEN price > 0 AND event_value < 0 THEN -price WHEN price > 0 THEN price
            ELSE event_value END) AS list_value
    FROM priced
    GROUP BY day
), days AS (
    SELECT event_timestamp::DATE AS day, count(*) FILTER (event_type = 'purchase') AS total_orders,
        coalesce(sum(event_value) FILTER (event_type = 'purchase'), 0) AS revenue,
        count(*) FILTER (event_type = 'click') AS clicks
    FROM bronze_user_events
    WHERE event_timestamp IS NOT NULL
    GROUP BY day
), customers AS (
    SELECT coalesce(min(registration_date), min(changed_at)::DATE) AS day
    FROM customer_changes
    GROUP BY customer_id
), registrations AS (
    SELECT day, count(*) AS joined FROM customers GROUP BY day
)
SELECT day AS business_date, total_orders, revenue,
    0.7 * coalesce(list_value, 0) AS cost_of_goods, 4::DOUBLE * total_orders AS fulfilment_cost,
    0.5::DOUBLE * clicks AS marketing_cost,
    cost_of_goods + fulfilment_cost + marketing_cost AS total_cost,
    revenue - total_cost AS profit,
    CASE WHEN revenue > 0 THEN profit / revenue END AS profit_margin,
    coalesce(joined, 0) AS new_customers, marketing_cost / joined AS customer_acquisition_cost,
    NULL::DOUBLE AS market_share
FROM days LEFT JOIN goods USING (day) LEFT JOIN registrations USING (day)
