SELECT msg_partition, msg_offset, CASE WHEN arrived_at < TIMESTAMP '2025-01-24' THEN 1 ELSE 2 END AS run,
       host, time, time_bucket, method, url, response, bytes, referer, useragent, latency
FROM requests
WHERE arrived_at >= TIMESTAMP '2025-01-23 18:00:00'
