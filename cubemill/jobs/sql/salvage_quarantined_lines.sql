SELECT partition_no, msg_offset, line_no, trip.* EXCLUDE (line_text)
FROM feed_lines
JOIN repairs USING (line_text)
JOIN trips_by_text AS trip ON trip.line_text = repaired_text
WHERE kind IN ('field_count', 'bad_number')
