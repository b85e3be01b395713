SELECT tpep_pickup_datetime, payment_type, ratecodeid, avg(total_amount) AS avg_total_amount,
    sum(passenger_count)::BIGINT AS sum_passenger_count
FROM trip_archive
GROUP BY ALL
