WITH span AS (
    SELECT min(event_timestamp::DATE) AS first_day, max(event_timestamp::DATE) AS last_day
    FROM bronze_user_events
), days AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS d FROM span
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS date, year(d)::INT AS year,
    quarter(d)::INT AS quarter, month(d)::INT AS month, day(d)::INT AS day,
    isodow(d)::INT AS day_of_week, dayname(d) AS day_name, monthname(d) AS month_name,
    isodow(d) >= 6 AS is_weekend, strftime(d, '%m-%d') IN ('01-01', '05-01', '12-25') AS is_holiday
FROM days
