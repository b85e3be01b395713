SELECT arrival.*, * EXCLUDE (arrival)
FROM (
    SELECT min(struct_pack(arrived_at, partition_no, msg_offset, line_no)) AS arrival,
        trip.* EXCLUDE (line_text)
    FROM topic_lines JOIN trips_by_text AS trip USING (line_text)
    WHERE topic = 'yellow'
    GROUP BY ALL
)
