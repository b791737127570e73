SELECT host, time, time_bucket, method, url, response, bytes, referer, useragent, latency, status
FROM logs
WHERE is_error AND time >= TIMESTAMP '2025-01-23 21:00:00'
