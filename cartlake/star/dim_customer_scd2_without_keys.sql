WITH states AS (
    SELECT *, changed_at::DATE AS day
    FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY change_seq DESC) = 1
), turns AS (
    SELECT *, CASE WHEN change_type <> 'delete'
        THEN json_array(customer_name, email, segment, registration_date) END AS content
    FROM states
    QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY customer_id ORDER BY day)
), versions AS (
    SELECT *, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS expiry_date
    FROM turns
    QUALIFY change_type <> 'delete'
)
SELECT customer_id, customer_name, email, segment, registration_date, day AS effective_date,
    expiry_date, expiry_date IS NULL AS is_current,
    row_number() OVER (PARTITION BY customer_id ORDER BY day)::INT AS version
FROM versions
