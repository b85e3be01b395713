SELECT time_grain, date_trunc(time_grain, pickup_time) AS period_start, pulocationid, ratecodeid,
    count(*) AS n_trips, sum(trip_distance) AS sum_trip_distance, avg(total_amount) AS avg_total_amount
FROM (
    SELECT *,
        CASE WHEN pickup_day < '2016-01-18' THEN 'day' WHEN pickup_day < '2016-01-29' THEN 'hour'
            ELSE 'second'
        END AS time_grain
    FROM usable_archived
)
GROUP BY ALL
