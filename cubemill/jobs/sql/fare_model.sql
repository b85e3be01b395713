WITH moments AS (
    SELECT ratecodeid, count(*) AS n_trips, avg(x) AS mean_x, avg(t) AS mean_t, avg(y) AS mean_y,
        var_pop(x) * var_pop(t) - covar_pop(x, t) ** 2 AS determinant,
        if(determinant > 1e-12 * var_pop(x) * var_pop(t), determinant, NULL) AS divisor,
        (covar_pop(x, y) * var_pop(t) - covar_pop(t, y) * covar_pop(x, t)) / divisor AS per_mile,
        (covar_pop(t, y) * var_pop(x) - covar_pop(x, y) * covar_pop(x, t)) / divisor AS per_minute,
        list([x, t, y]) AS rides
    FROM (
        SELECT ratecodeid, trip_distance AS x, duration / 60 AS t, fare_amount AS y
        FROM usable_archived
        WHERE duration BETWEEN 60 AND 10800 AND x > 0 AND x <= 100 AND y > 0 AND y <= 500
    )
    GROUP BY ratecodeid
    HAVING n_trips >= 30
)
SELECT ratecodeid, n_trips, mean_y - per_mile * mean_x - per_minute * mean_t AS base_fare,
    per_mile, per_minute,
    sqrt(list_avg(list_transform(
        rides, lambda ride: (ride[3] - base_fare - per_mile * ride[1] - per_minute * ride[2]) ** 2
    ))) AS rmse
FROM moments
