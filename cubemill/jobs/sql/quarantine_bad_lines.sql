SELECT partition_no, msg_offset, line_no, line_text, kind AS reason, bad_column
FROM feed_lines
WHERE kind IN ('field_count', 'bad_number')
