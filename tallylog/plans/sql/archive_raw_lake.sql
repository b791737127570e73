SELECT msg_partition, msg_offset, arrived_at, value, CAST(arrived_at AS DATE) AS log_date FROM log_messages
