SELECT pickup_day, payment_type, pulocationid, ratecodeid, count(*) AS n_trips,
    avg(total_amount) AS avg_total_amount, sum(passenger_count)::BIGINT AS sum_passenger_count,
    sum(trip_distance) AS sum_trip_distance
FROM usable_archived
GROUP BY CUBE (pickup_day, payment_type, pulocationid, ratecodeid)
HAVING n_trips > 0
