WITH messages AS (
    SELECT *,
        CASE WHEN NOT json_valid(payload) THEN NULL
            WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END AS body
    FROM topic_messages
)
SELECT partition_no, offset_no,
    body ->> 'location_id' AS location_id,
    body ->> 'weather_condition' AS weather_condition,
    CASE WHEN json_type(body, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (body ->> 'temperature')::DOUBLE END AS temperature,
    CASE WHEN json_type(body, '$.wind_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (body ->> 'wind_speed')::DOUBLE END AS wind_speed,
    CASE WHEN json_type(body, '$.data_delay_hours') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(body ->> 'data_delay_hours' AS INT) END AS data_delay_hours,
    try_cast(body ->> 'observation_time' AS TIMESTAMPTZ) AS observation_time,
    broker_timestamp AS ingestion_timestamp
FROM messages
WHERE topic = 'weather-data'
