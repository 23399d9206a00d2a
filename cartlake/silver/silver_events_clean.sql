WITH trimmed AS (
    SELECT * REPLACE (
        lower(trim(event_id, ' ')) AS event_id, trim(user_id, ' ') AS user_id,
        lower(trim(event_type, ' ')) AS event_type, trim(product_id, ' ') AS product_id)
    FROM bronze_user_events
), valid AS (
    SELECT * REPLACE (ltrim(user_id, '0') AS user_id, ltrim(product_id, '0') AS product_id)
    FROM trimmed t
    WHERE regexp_full_match(event_id, 'evt_[0-9]{5,}')
        AND event_type IN ('click', 'purchase', 'view')
        AND event_timestamp IS NOT NULL
        AND regexp_full_match(t.user_id, '[0-9]*[1-9][0-9]*')
        AND (t.product_id IS NULL OR regexp_full_match(t.product_id, '[0-9]*[1-9][0-9]*'))
)
SELECT *
FROM valid
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY ingestion_timestamp DESC, event_timestamp DESC, user_id DESC, event_type DESC,
        product_id DESC NULLS LAST, event_value DESC NULLS LAST, session_id DESC NULLS LAST) = 1
