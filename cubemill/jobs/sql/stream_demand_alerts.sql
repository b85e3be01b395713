WITH usual AS (
    SELECT pulocationid, isodow(pickup_time) AS weekday, hour(pickup_time) AS hour, count(*) / 4 AS trips
    FROM usable_archived
    WHERE pickup_day BETWEEN '2016-01-04' AND '2016-01-31'
    GROUP BY ALL
),
arrivals AS (
    SELECT *, isodow(pickup_time) AS weekday, hour(pickup_time) AS hour,
        row_number() OVER (PARTITION BY pickup_hour, pulocationid ORDER BY arrived_at) AS so_far
    FROM usable_streamed
)
SELECT pickup_hour, pulocationid, count(*) AS n_trips, coalesce(trips, 0) AS usual_trips,
    min(arrived_at) FILTER (so_far >= 5 AND so_far > 3 * coalesce(trips, 0)) AS raised_at
FROM arrivals LEFT JOIN usual USING (pulocationid, weekday, hour)
GROUP BY pickup_hour, pulocationid, trips
HAVING raised_at IS NOT NULL
