SELECT window_start, payment_type, ratecodeid, count(*) FILTER (NOT is_late) AS n_trips,
    count(*) FILTER (is_late) AS n_late, avg(total_amount) FILTER (NOT is_late) AS avg_total_amount,
    coalesce(sum(passenger_count) FILTER (NOT is_late), 0)::BIGINT AS sum_passenger_count
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, pickup_time) AS window_start,
        max(pickup_time) FILTER (pickup_time <= arrived_at) OVER (
            ORDER BY batch_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 5 SECOND PRECEDING
        ) - INTERVAL 2 HOUR AS watermark,
        coalesce(window_start + INTERVAL 15 MINUTE <= watermark, false) AS is_late
    FROM usable_streamed
)
GROUP BY ALL
