WITH loads AS (
    SELECT strftime(published_at, '%Y-%m') AS load_month,
        count(DISTINCT change_seq) AS change_count, row_number() OVER (ORDER BY load_month) AS step
    FROM customer_changes
    GROUP BY load_month
), states AS (
    SELECT *, changed_at::DATE AS day
    FROM customer_changes JOIN loads ON strftime(published_at, '%Y-%m') <= load_month
    QUALIFY row_number() OVER (PARTITION BY step, customer_id, day ORDER BY change_seq DESC) = 1
), turns AS (
    SELECT *, CASE WHEN change_type <> 'delete'
        THEN json_array(customer_name, email, segment, registration_date) END AS content
    FROM states
    QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY step, customer_id ORDER BY day)
), versions AS (
    SELECT *, lead(day) OVER (PARTITION BY step, customer_id ORDER BY day) AS expiry_date
    FROM turns
    QUALIFY change_type <> 'delete'
), effects AS (
    SELECT coalesce(n.step, o.step + 1) AS step,
        count(*) FILTER (o.day IS NULL) AS added,
        count(*) FILTER (n.day IS NULL) AS removed,
        count(*) FILTER (o.day = n.day AND (
            o.content <> n.content OR o.expiry_date IS DISTINCT FROM n.expiry_date)) AS updated,
        count(n.day) AS total,
        count(n.day) FILTER (n.expiry_date IS NULL) AS still_open
    FROM versions n
    FULL JOIN versions o ON n.step = o.step + 1 AND n.customer_id = o.customer_id AND n.day = o.day
    GROUP BY 1
)
SELECT load_month, change_count, coalesce(added, 0) AS versions_added,
    coalesce(removed, 0) AS versions_removed, coalesce(updated, 0) AS versions_updated,
    coalesce(total, 0) AS total_versions, coalesce(still_open, 0) AS current_versions
FROM loads LEFT JOIN effects USING (step)
