SELECT trip.* EXCLUDE (line_text)
FROM topic_lines JOIN trips_by_text AS trip USING (line_text)
WHERE topic = 'yellow'
EXCEPT
SELECT * FROM trip_archive
