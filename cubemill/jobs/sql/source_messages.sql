SELECT topic, partition_no, msg_offset, arrived_at, octet_length(msg_key)::INT AS n_key_bytes,
    octet_length(msg_value)::INT AS n_value_bytes
FROM trip_messages
WHERE topic IN ('yellow', 'yellow_east')
