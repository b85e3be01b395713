SELECT batch_start, n_messages, count(*) FILTER (kind = 'header') AS n_headers,
    count(*) FILTER (kind IN ('field_count', 'bad_number')) AS n_bad_lines,
    count(*) FILTER (kind = 'trip') AS n_trips, n_trips = 0 AS skipped,
    coalesce(date_diff('second', lag(batch_start) OVER (ORDER BY batch_start), batch_start) // 5 - 1, 0)
        AS idle_before
FROM (SELECT batch_start, count(*) AS n_messages FROM messages WHERE topic = 'yellow' GROUP BY ALL)
LEFT JOIN feed_lines USING (batch_start)
GROUP BY batch_start, n_messages
