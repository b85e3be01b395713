SELECT sender, n_trips, n_early, n_late, delays[(n_trips + 1) // 2] AS median_delay,
    delays[(95 * n_trips + 99) // 100] AS p95_delay, delays[n_trips] AS max_delay
FROM (
    SELECT sender, count(*) AS n_trips, count(*) FILTER (delay < 0) AS n_early,
        count(*) FILTER (delay > 10800) AS n_late, list_sort(list(delay)) AS delays
    FROM (
        SELECT sender, date_diff('second', pickup_time, date_trunc('second', arrived_at)) AS delay
        FROM streamed
        WHERE pickup_time IS NOT NULL
    )
    GROUP BY sender
)
