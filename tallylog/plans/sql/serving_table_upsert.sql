SELECT host, time, time_bucket, method, url, response, bytes, referer, useragent, latency
FROM (SELECT * REPLACE (date_trunc('millisecond', time) AS time) FROM requests)
QUALIFY row_number() OVER (
  PARTITION BY time_bucket, time ORDER BY arrived_at DESC, msg_partition DESC, msg_offset DESC) = 1
