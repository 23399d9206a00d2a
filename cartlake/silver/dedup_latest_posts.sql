SELECT *, count(*) OVER (PARTITION BY post_id) AS source_rows
FROM bronze_user_posts
WHERE post_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY post_id
    ORDER BY ingestion_timestamp DESC, created_timestamp DESC NULLS LAST, title DESC NULLS LAST,
        user_id DESC NULLS LAST) = 1
