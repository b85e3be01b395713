WITH cells AS (
    SELECT cube_name, pickup_day, sum(passengers) AS passengers
    FROM cube_facts
    WHERE origin = 'feed' AND pickup_time IS NOT NULL
    GROUP BY cube_name, pickup_day, pickup_time, dim_code, ratecodeid, batch_start
    QUALIFY batch_start = max(batch_start) OVER (PARTITION BY cube_name, pickup_time, dim_code, ratecodeid)
),
days AS (
    SELECT pickup_day, count(*) + count(*) FILTER (arrived_at < '2016-02-04') AS archive_rows
    FROM streamed
    GROUP BY ALL
)
SELECT pickup_day, archive_rows, count(*) FILTER (cube_name = 'payment') AS payment_cells,
    count(*) FILTER (cube_name = 'location') AS location_cells,
    coalesce(sum(passengers), 0)::BIGINT AS stored_passengers
FROM days LEFT JOIN cells USING (pickup_day)
GROUP BY ALL
