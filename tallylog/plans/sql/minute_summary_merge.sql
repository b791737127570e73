SELECT time_minute, method, count(*) AS requests, count(*) FILTER (status >= 400) AS errors,
       avg(latency) AS avg_latency, max(latency) AS max_latency, count(DISTINCT CAST(arrived_at AS DATE)) AS loads
FROM requests
WHERE method IS NOT NULL
GROUP BY ALL
