SELECT cube_name, pickup_time AS tpep_pickup_datetime, dim_code, ratecodeid, avg_total_amount,
    passengers::INT AS sum_passenger_count, sum_trip_distance
FROM (
    SELECT cube_name, pickup_time, dim_code, ratecodeid, avg(total_amount) AS avg_total_amount,
        sum(passengers) AS passengers, sum(miles) AS sum_trip_distance
    FROM cube_facts
    WHERE origin = 'feed' AND pickup_time IS NOT NULL
    GROUP BY cube_name, pickup_time, dim_code, ratecodeid, batch_start
    QUALIFY batch_start = max(batch_start) OVER (PARTITION BY cube_name, pickup_time, dim_code, ratecodeid)
)
WHERE passengers IS NULL OR try_cast(passengers AS INT) IS NOT NULL
