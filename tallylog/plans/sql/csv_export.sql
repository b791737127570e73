SELECT nullif(host, '') AS host, time, nullif(time_bucket, '') AS time_bucket, nullif(method, '') AS method,
       nullif(url, '') AS url, nullif(response, '') AS response, bytes, nullif(referer, '') AS referer,
       nullif(useragent, '') AS useragent, latency
FROM access_logs
WHERE time IS NOT NULL
