SELECT method, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, method) AS position
FROM access_logs
WHERE method IS NOT NULL
GROUP BY method
