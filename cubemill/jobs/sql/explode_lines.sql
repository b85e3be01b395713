SELECT partition_no, msg_offset, line_no, line_text FROM topic_lines WHERE topic = 'yellow'
