SELECT piece AS batch_start, pickup_time, payment_type, ratecodeid, count(DISTINCT batch) AS n_batches,
    count(*) AS n_trips, sum(total_amount) AS sum_total_amount,
    sum(passenger_count)::BIGINT AS sum_passenger_count
FROM (
    SELECT * RENAME (batch_start AS batch),
        CASE WHEN batch_start >= '2016-02-06' THEN batch_start END AS piece
    FROM usable_streamed
)
GROUP BY ALL
