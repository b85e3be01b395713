SELECT pickup_text, payment_type, ratecodeid, pickup_time AS tpep_pickup_datetime,
    NULL::DOUBLE AS total_amount, NULL::INT AS passenger_count, avg_total_amount, sum_passenger_count,
    CASE WHEN pickup_time IS NULL THEN 'bad_time' WHEN sum_passenger_count IS NULL THEN 'overflow'
        ELSE 'stored'
    END AS status
FROM (
    SELECT tpep_pickup_datetime AS pickup_text, pickup_time, payment_type, ratecodeid,
        avg(total_amount) AS avg_total_amount,
        try_cast(sum(passenger_count) AS INT) AS sum_passenger_count
    FROM archived
    GROUP BY ALL
)
