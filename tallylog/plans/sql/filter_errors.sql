SELECT host, time, time_bucket, method, url, response, bytes, referer, useragent, latency
FROM logs
WHERE is_error
