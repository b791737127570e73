SELECT time_hour, count(*) AS requests,
       count(DISTINCT row(host, time, method, url, response, bytes, referer, useragent, latency)) AS distinct_requests,
       distinct_requests - count(DISTINCT date_trunc('millisecond', time)) AS lost_by_millisecond,
       distinct_requests - count(DISTINCT time) AS lost_by_microsecond,
       distinct_requests - count(DISTINCT row(date_trunc('millisecond', time), host)) AS lost_by_millisecond_host
FROM logs
WHERE time IS NOT NULL
GROUP BY time_hour
