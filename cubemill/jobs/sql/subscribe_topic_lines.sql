SELECT topic, partition_no, msg_offset, line_no, sender, line_text, len(fields)::INT AS n_fields,
    kind = 'header' AS is_header
FROM topic_lines JOIN verdicts USING (line_text)
WHERE topic IN ('yellow', 'yellow_east')
