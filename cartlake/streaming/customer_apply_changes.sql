SELECT customer_id, customer_name, email, segment, registration_date, change_seq, changed_at
FROM customer_changes
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) = 1
    AND change_type <> 'delete'
