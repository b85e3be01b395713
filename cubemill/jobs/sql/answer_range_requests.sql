WITH requests AS (
    SELECT *, coalesce(cube_name IN ('payment', 'location') AND from_time <= to_time, false) AS is_valid
    FROM cube_requests
    WHERE to_time IS NOT NULL
),
totals AS (
    SELECT request_id, count(*) AS n, avg(total_amount) AS mean, sum(passenger_count) AS passengers,
        sum(trip_distance) AS miles
    FROM requests AS request
    JOIN usable_archived AS trip ON pickup_time >= from_time AND pickup_time < to_time
    WHERE is_valid AND coalesce(request.ratecodeid = trip.ratecodeid, true)
        AND coalesce(if(
            cube_name = 'payment',
            request.payment_type = trip.payment_type,
            request.pulocationid = trip.pulocationid
        ), true)
    GROUP BY request_id
)
SELECT request_id, if(is_valid, 'ok', 'invalid') AS status,
    if(is_valid, coalesce(n, 0), NULL) AS n_trips, mean AS avg_total_amount,
    if(is_valid AND cube_name = 'payment', coalesce(passengers, 0), NULL)::BIGINT AS sum_passenger_count,
    if(is_valid AND cube_name = 'location', coalesce(miles, 0), NULL) AS sum_trip_distance
FROM requests LEFT JOIN totals USING (request_id)
