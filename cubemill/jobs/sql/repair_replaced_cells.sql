SELECT cube_name, pickup_time, dim_code, ratecodeid, count(DISTINCT batch_start) AS n_batches,
    count(*) FILTER (NOT is_last) AS n_lost_trips,
    avg(total_amount) FILTER (is_last) AS stored_avg, avg(total_amount) AS true_avg,
    sum(coalesce(miles, passengers)) FILTER (is_last) AS stored_sum,
    sum(coalesce(miles, passengers)) AS true_sum
FROM (
    SELECT *,
        batch_start = max(batch_start) OVER (PARTITION BY cube_name, pickup_time, dim_code, ratecodeid)
            AS is_last
    FROM cube_facts
    WHERE origin = 'feed' AND pickup_time IS NOT NULL AND is_finite
)
GROUP BY ALL
HAVING n_batches > 1
