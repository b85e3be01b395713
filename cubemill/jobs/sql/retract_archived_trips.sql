SELECT cube_name, pickup_time, dim_code, ratecodeid, count(*) FILTER (NOT stays) AS n_retracted,
    count(*) FILTER (stays) AS n_trips, avg(total_amount) FILTER (stays) AS avg_total_amount,
    (sum(passengers) FILTER (stays))::BIGINT AS sum_passenger_count,
    sum(miles) FILTER (stays) AS sum_trip_distance
FROM (SELECT *, is_finite AND trip_distance <= 100 AND fare_amount <= 500 AS stays FROM cube_facts)
WHERE origin = 'archive' AND pickup_time IS NOT NULL
GROUP BY cube_name, pickup_time, dim_code, ratecodeid
