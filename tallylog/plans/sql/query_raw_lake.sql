SELECT msg_partition, msg_offset, CAST(arrived_at AS DATE) AS log_date,
       host, time, time_bucket, method, url, response, bytes, referer, useragent, latency
FROM requests
WHERE log_date BETWEEN DATE '2025-01-23' AND DATE '2025-01-24'
