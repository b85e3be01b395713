WITH cells AS (
    SELECT cube_name, pickup_hour, count(*) AS n_trips, sum(passengers) AS passengers
    FROM cube_facts
    WHERE origin = 'feed' AND pickup_time IS NOT NULL
    GROUP BY cube_name, pickup_hour, pickup_time, dim_code, ratecodeid, batch_start
    QUALIFY batch_start = max(batch_start) OVER (PARTITION BY cube_name, pickup_time, dim_code, ratecodeid)
),
hours AS (
    SELECT pickup_hour, count(*) AS archive_rows, sum(passenger_count)::BIGINT AS archive_passengers
    FROM streamed
    GROUP BY pickup_hour
)
SELECT pickup_hour, archive_rows, archive_passengers,
    count(*) FILTER (cube_name = 'payment') AS payment_cells,
    coalesce(sum(passengers), 0)::BIGINT AS payment_passengers,
    count(*) FILTER (cube_name = 'location') AS location_cells,
    coalesce(sum(n_trips) FILTER (cube_name = 'location'), 0)::BIGINT AS location_trips
FROM hours LEFT JOIN cells USING (pickup_hour)
GROUP BY ALL
