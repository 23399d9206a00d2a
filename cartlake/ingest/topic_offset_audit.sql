WITH gaps AS (
    SELECT *, offset_no - 1 - lag(offset_no) OVER (
        PARTITION BY topic, partition_no ORDER BY offset_no) AS gap
    FROM topic_messages
)
SELECT topic, partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    count(*) AS message_count, count(*) FILTER (gap > 0) AS gap_count,
    coalesce(max(gap), 0) AS largest_gap, coalesce(sum(gap), 0)::BIGINT AS missing_offsets
FROM gaps
GROUP BY topic, partition_no
