WITH days AS (
    SELECT pulocationid, pickup_day, count(*) AS n, sum(total_amount) AS revenue
    FROM usable_archived
    GROUP BY ALL
)
SELECT pulocationid, day.pickup_day, day.n AS n_trips,
    sum(past.n) FILTER (day.pickup_day - past.pickup_day < 7)::BIGINT AS trips_7d,
    sum(past.revenue) FILTER (day.pickup_day - past.pickup_day < 7) / trips_7d AS avg_total_7d,
    day.n / sum(past.n) FILTER (day.pickup_day - past.pickup_day = 7) - 1 AS week_change,
    sum(past.revenue) FILTER (past.pickup_day >= date_trunc('month', day.pickup_day)) AS revenue_mtd
FROM days AS day JOIN days AS past USING (pulocationid)
WHERE past.pickup_day <= day.pickup_day
GROUP BY pulocationid, day.pickup_day, day.n
