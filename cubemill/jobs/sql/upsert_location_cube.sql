SELECT pickup_time, pulocationid, ratecodeid, sum(trip_distance) AS sum_trip_distance,
    avg(total_amount) AS avg_total_amount, batch_start
FROM all_trips
WHERE origin <> 'files' AND pickup_time IS NOT NULL
GROUP BY pickup_time, pulocationid, ratecodeid, batch_start
QUALIFY row_number() OVER (
    PARTITION BY pickup_time, pulocationid, ratecodeid ORDER BY batch_start DESC NULLS LAST
) = 1
