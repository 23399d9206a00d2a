WITH viewed AS (
    SELECT *, min(event_timestamp) FILTER (event_type = 'view') OVER (
        PARTITION BY user_id, session_id, product_id) AS view_time
    FROM bronze_user_events
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND product_id IS NOT NULL
), clicked AS (
    SELECT *, min(event_timestamp) FILTER (event_type = 'click' AND event_timestamp >= view_time)
        OVER (PARTITION BY user_id, session_id, product_id) AS click_time
    FROM viewed
    WHERE view_time IS NOT NULL
), journeys AS (
    SELECT product_id, click_time,
        bool_or(event_type = 'purchase' AND event_timestamp >= click_time) AS bought
    FROM clicked
    GROUP BY user_id, session_id, product_id, click_time
)
SELECT product_id, count(*) AS viewed, count(click_time) AS clicked,
    count(*) FILTER (bought) AS purchased, purchased / viewed AS conversion_rate
FROM journeys
GROUP BY product_id
