SELECT time_minute, method, count(*) AS count, avg(latency) AS avg_latency
FROM requests
WHERE method IS NOT NULL
GROUP BY ALL
