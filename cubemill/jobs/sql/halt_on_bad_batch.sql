WITH batches AS (
    SELECT batch_start, count(*) FILTER (kind = 'trip') AS n_trips,
        count(*) FILTER (kind IN ('field_count', 'bad_number')) AS n_bad_lines
    FROM (SELECT DISTINCT batch_start FROM messages WHERE topic = 'yellow')
    LEFT JOIN feed_lines USING (batch_start)
    GROUP BY ALL
)
SELECT batch_start,
    CASE WHEN batch_start > failed THEN 'waiting' WHEN batch_start = failed THEN 'failed'
        ELSE 'done'
    END AS status,
    n_trips, n_bad_lines, CASE status WHEN 'done' THEN n_trips ELSE 0 END AS n_archived
FROM (SELECT *, min(batch_start) FILTER (n_bad_lines > 0) OVER () AS failed FROM batches)
