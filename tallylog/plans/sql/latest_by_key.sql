SELECT msg_partition, msg_offset,
       host, time, time_bucket, method, url, response, bytes, referer, useragent, latency
FROM requests
QUALIFY row_number() OVER (
  PARTITION BY host, time, method, url ORDER BY arrived_at DESC, msg_partition DESC, msg_offset DESC) = 1
