SELECT time_minute, method, count(*) AS count
FROM logs
WHERE time IS NOT NULL AND method IS NOT NULL
GROUP BY ALL
