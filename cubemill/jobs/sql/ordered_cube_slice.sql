SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY dim_code DESC, trip.ratecodeid)::INT AS cell_no,
    dim_code, trip.ratecodeid, avg(total_amount) AS avg_total_amount,
    sum(passengers)::BIGINT AS sum_passenger_count, sum(miles) AS sum_trip_distance
FROM cube_requests AS request
JOIN cube_facts AS trip ON trip.cube_name = request.cube_name AND pickup_time = from_time
WHERE origin = 'archive' AND to_time IS NULL
    AND coalesce(request.ratecodeid = trip.ratecodeid, true)
    AND coalesce(dim_code = if(request.cube_name = 'payment', request.payment_type, request.pulocationid), true)
GROUP BY request_id, dim_code, trip.ratecodeid
