SELECT partition_no, msg_offset, line_no, line_text FROM feed_lines WHERE kind <> 'header'
