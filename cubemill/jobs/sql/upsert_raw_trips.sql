SELECT trip.* EXCLUDE (line_text)
FROM (
    SELECT line_text
    FROM streamed
    WHERE pickup_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY total_amount, pickup_time
        ORDER BY arrived_at DESC, partition_no DESC, msg_offset DESC, line_no DESC
    ) = 1
)
JOIN trips_by_text AS trip USING (line_text)
