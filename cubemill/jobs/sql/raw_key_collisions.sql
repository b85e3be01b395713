SELECT total_amount, pickup_time, count(*) AS n_rows, count(DISTINCT trip) AS n_distinct_trips,
    n_distinct_trips - 1 AS n_lost_trips, count(DISTINCT pulocationid) AS n_zones
FROM trip_archive AS trip
JOIN (SELECT DISTINCT tpep_pickup_datetime, pickup_time FROM archived) USING (tpep_pickup_datetime)
WHERE pickup_time IS NOT NULL
GROUP BY total_amount, pickup_time
HAVING n_distinct_trips > 1
