WITH cells AS (
    SELECT pickup_hour, pulocationid, ratecodeid,
        sum(total_amount::VARCHAR::DECIMAL(20, 2) * 100)::BIGINT AS cell_cents,
        row_number() OVER (
            PARTITION BY pickup_day ORDER BY cell_cents DESC, pickup_hour, pulocationid, ratecodeid
        )::INT AS cell_rank
    FROM usable_archived
    GROUP BY pickup_day, pickup_hour, pulocationid, ratecodeid
)
SELECT pickup_hour, cell_rank, cell_cents, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
    passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid,
    payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    total_amount
FROM usable_archived JOIN cells USING (pickup_hour, pulocationid, ratecodeid)
WHERE cell_rank <= 3
