SELECT window_start, pulocationid, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_trips,
    sum(trip_distance) AS sum_trip_distance, avg(total_amount) AS avg_total_amount
FROM (
    SELECT *,
        time_bucket(INTERVAL 15 MINUTE, pickup_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM usable_streamed
)
GROUP BY ALL
