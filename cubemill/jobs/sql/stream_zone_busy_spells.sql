SELECT pulocationid, min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup,
    count(*) AS n_trips, sum(total_amount) AS revenue
FROM (
    SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY pulocationid ORDER BY pickup_time) AS spell
    FROM (
        SELECT *, date_diff(
            'second', lag(pickup_time) OVER (PARTITION BY pulocationid ORDER BY pickup_time), pickup_time
        ) AS gap
        FROM usable_streamed
    )
)
GROUP BY pulocationid, spell
