SELECT pulocationid, dolocationid, n_trips, n_days, durations[(n_trips + 1) // 2] AS median_seconds,
    durations[(9 * n_trips + 9) // 10] AS p90_seconds, totals[(n_trips + 1) // 2] AS median_total
FROM (
    SELECT pulocationid, dolocationid, count(*) AS n_trips, count(DISTINCT pickup_day) AS n_days,
        list_sort(list(duration)) AS durations, list_sort(list(total_amount)) AS totals
    FROM usable_archived
    WHERE duration > 0
    GROUP BY pulocationid, ROLLUP (dolocationid)
)
