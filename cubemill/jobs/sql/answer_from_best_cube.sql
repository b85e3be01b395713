WITH answers AS (
    SELECT dimension_name,
        unnest(['count', 'avg(total_amount)', 'sum(fare_amount)', 'max(trip_distance)']) AS measure_name,
        pickup_day, dim_code,
        unnest([count(*)::DOUBLE, avg(total_amount), sum(fare_amount), max(trip_distance)]) AS measure_value
    FROM (
        SELECT pickup_day, total_amount, fare_amount, trip_distance,
            unnest(['vendorid', 'payment_type', 'pulocationid', 'dolocationid']) AS dimension_name,
            unnest([vendorid, payment_type, pulocationid, dolocationid]) AS dim_code
        FROM usable_archived
    )
    GROUP BY dimension_name, pickup_day, dim_code
),
stored AS (
    SELECT cube_name, count(DISTINCT (period_start, coords)) AS n_cells,
        unnest(list(DISTINCT measure_name) || ['count']) AS measure_name
    FROM configured_measures
    WHERE origin = 'archive' AND period_start IS NOT NULL
    GROUP BY cube_name
),
sources AS (
    SELECT dimension_name, measure_name, first(cube_name ORDER BY n_cells, cube_name) AS source_cube
    FROM stored
    JOIN (SELECT cube_name, unnest(dimension_list) AS dimension_name FROM cube_specs) USING (cube_name)
    GROUP BY dimension_name, measure_name
)
SELECT dimension_name, measure_name, pickup_day, dim_code, source_cube, measure_value
FROM answers LEFT JOIN sources USING (dimension_name, measure_name)
