SELECT cube_name, batch_start, count(*) AS n_cells, count(*) FILTER (version = 1) AS n_inserted,
    count(*) FILTER (version > 1) AS n_replaced
FROM (
    SELECT cube_name, batch_start,
        row_number() OVER (PARTITION BY cube_name, pickup_time, dim_code, ratecodeid ORDER BY batch_start)
            AS version
    FROM cube_facts
    WHERE origin = 'feed' AND pickup_time IS NOT NULL
    GROUP BY cube_name, pickup_time, dim_code, ratecodeid, batch_start
)
GROUP BY ALL
