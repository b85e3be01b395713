SELECT pickup_day, count(*) FILTER (origin = 'archive') AS rows_before,
    count(*) FILTER (origin = 'feed') AS rows_after
FROM (SELECT DISTINCT origin, pickup_day, pickup_time, total_amount FROM all_trips)
WHERE origin <> 'files' AND pickup_time IS NOT NULL
GROUP BY ALL
