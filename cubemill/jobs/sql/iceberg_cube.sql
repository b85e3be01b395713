SELECT hour(pickup_time)::INT AS hour_of_day, pulocationid, dolocationid, payment_type, ratecodeid,
    count(*) AS n_trips, avg(total_amount) AS avg_total_amount, sum(trip_distance) AS sum_trip_distance
FROM usable_archived
GROUP BY CUBE (hour_of_day, pulocationid, dolocationid, payment_type, ratecodeid)
HAVING n_trips > 0 AND n_trips * 1000 >= (SELECT count(*) FROM usable_archived)
