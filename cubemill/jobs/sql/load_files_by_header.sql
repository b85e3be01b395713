SELECT * EXCLUDE (line_text) FROM reordered_file_lines JOIN trips_by_text USING (line_text)
