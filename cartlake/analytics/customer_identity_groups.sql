WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address
    FROM customer_changes
    WHERE address <> ''
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM holders a JOIN holders b USING (address)
), reached (customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM customer_changes
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
