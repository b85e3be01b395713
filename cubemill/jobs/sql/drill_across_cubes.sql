SELECT pickup_hour, ratecodeid, count(*) AS n_trips, sum(total_amount) AS revenue,
    sum(passenger_count)::BIGINT AS sum_passenger_count, sum(trip_distance) AS sum_trip_distance,
    if(sum_passenger_count > 0, revenue / sum_passenger_count, NULL) AS revenue_per_passenger,
    if(sum_passenger_count > 0, sum_trip_distance / sum_passenger_count, NULL) AS miles_per_passenger,
    if(sum_trip_distance > 0, revenue / sum_trip_distance, NULL) AS revenue_per_mile
FROM usable_archived
GROUP BY pickup_hour, ratecodeid
