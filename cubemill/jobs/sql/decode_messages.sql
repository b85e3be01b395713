SELECT * EXCLUDE (topic) FROM messages WHERE topic = 'yellow'
