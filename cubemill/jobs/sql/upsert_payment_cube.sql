SELECT pickup_time, payment_type, ratecodeid, avg(total_amount) AS avg_total_amount,
    sum(passenger_count)::BIGINT AS sum_passenger_count, batch_start
FROM all_trips
WHERE origin <> 'files' AND pickup_time IS NOT NULL
GROUP BY pickup_time, payment_type, ratecodeid, batch_start
QUALIFY row_number() OVER (
    PARTITION BY pickup_time, payment_type, ratecodeid ORDER BY batch_start DESC NULLS LAST
) = 1
