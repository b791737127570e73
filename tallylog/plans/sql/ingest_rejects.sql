SELECT msg_partition, msg_offset, arrived_at, value, reason FROM parsed WHERE reason IS NOT NULL
