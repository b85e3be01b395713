SELECT tpep_pickup_datetime, pulocationid, ratecodeid, sum(trip_distance) AS sum_trip_distance,
    avg(total_amount) AS avg_total_amount
FROM trip_archive
GROUP BY ALL
