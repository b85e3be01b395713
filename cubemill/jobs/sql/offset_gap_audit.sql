SELECT topic, partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) AS n_messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS n_bytes,
    count(*) FILTER (gap > 0) AS n_gaps, coalesce(sum(gap), 0)::BIGINT AS n_missing,
    coalesce(max(gap), 0) AS longest_gap
FROM (
    SELECT *,
        msg_offset - lag(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) - 1 AS gap
    FROM trip_messages
)
GROUP BY ALL
