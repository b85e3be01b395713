SELECT partition_no, msg_offset, line_no, generate_subscripts(fields, 1)::INT AS field_no,
    unnest(fields) AS field_text
FROM feed_lines
