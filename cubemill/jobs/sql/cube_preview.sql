SELECT batch_start, cube_name,
    row_number() OVER (sheet ORDER BY tpep_pickup_datetime, dim_code, ratecodeid)::INT AS row_no,
    count(*) OVER sheet AS n_cells, tpep_pickup_datetime, dim_code, ratecodeid,
    avg(total_amount) AS avg_total_amount, sum(passengers)::BIGINT AS sum_passenger_count,
    sum(miles) AS sum_trip_distance
FROM cube_facts
WHERE origin = 'feed'
GROUP BY batch_start, cube_name, tpep_pickup_datetime, dim_code, ratecodeid
WINDOW sheet AS (PARTITION BY batch_start, cube_name)
QUALIFY row_no <= 20
