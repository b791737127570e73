SELECT row_number() OVER (
         ORDER BY time DESC, host, time_bucket, method, url, response, bytes, referer, useragent, latency) AS position, *
FROM access_logs
