SELECT * EXCLUDE (origin) FROM configured_measures WHERE origin = 'archive'
