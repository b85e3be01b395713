SELECT batch_start, cube_name, tpep_pickup_datetime, dim_code, ratecodeid, count(*) AS n_trips,
    avg(total_amount) AS avg_total_amount, sum(passengers)::BIGINT AS sum_passenger_count,
    sum(miles) AS sum_trip_distance
FROM cube_facts
WHERE origin = 'feed'
GROUP BY ALL
