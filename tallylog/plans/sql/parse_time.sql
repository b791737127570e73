SELECT msg_partition, msg_offset, sent, time FROM parsed
