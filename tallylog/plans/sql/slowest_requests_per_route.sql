SELECT log_date, route,
       row_number() OVER (
         PARTITION BY log_date, route ORDER BY latency DESC, time, host, url, method, response) AS position,
       latency, time, host, url, method, response
FROM logs
WHERE time IS NOT NULL AND url IS NOT NULL AND latency IS NOT NULL
QUALIFY position <= 3
