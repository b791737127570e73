SELECT msg_partition, msg_offset,
       host, time, time_bucket, method, url, response, bytes, referer, useragent, latency, reason
FROM parsed
