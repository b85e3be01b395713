SELECT reversal.partition_no, reversal.msg_offset, reversal.line_no, reversal.total_amount,
    trip.partition_no AS original_partition_no, trip.msg_offset AS original_offset,
    trip.line_no AS original_line_no, trip.payment_type AS original_payment_type
FROM usable_streamed AS reversal
LEFT JOIN usable_streamed AS trip
    ON trip.total_amount = -reversal.total_amount AND trip.vendorid = reversal.vendorid
    AND trip.pulocationid = reversal.pulocationid AND trip.dolocationid = reversal.dolocationid
    AND trip.tpep_pickup_datetime = reversal.tpep_pickup_datetime
    AND trip.tpep_dropoff_datetime = reversal.tpep_dropoff_datetime
    AND trip.arrived_at BETWEEN reversal.arrived_at - INTERVAL 24 HOUR
        AND reversal.arrived_at + INTERVAL 24 HOUR
WHERE reversal.total_amount < 0
QUALIFY row_number() OVER (
    PARTITION BY reversal.partition_no, reversal.msg_offset, reversal.line_no
    ORDER BY trip.arrived_at, trip.partition_no, trip.msg_offset, trip.line_no
) = 1
