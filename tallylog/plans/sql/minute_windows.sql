SELECT time_minute, count(*) AS count, avg(latency) AS avg_latency
FROM logs
WHERE time IS NOT NULL
GROUP BY time_minute
