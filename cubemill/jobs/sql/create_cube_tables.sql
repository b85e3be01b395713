SELECT cube_name, count(DISTINCT (pickup_time, dim_code, ratecodeid)) AS n_cells, count(*) AS n_trips,
    min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup
FROM cube_facts
WHERE origin = 'archive' AND pickup_time IS NOT NULL
GROUP BY cube_name
