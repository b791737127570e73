SELECT grouping(log_date, method, status_class)::INTEGER AS level, log_date, method, status_class,
       count(*) AS requests, count(DISTINCT host) AS hosts, sum(bytes)::BIGINT AS total_bytes,
       avg(latency) AS avg_latency
FROM (SELECT *, CASE WHEN status BETWEEN 100 AND 599 THEN status // 100 END AS status_class FROM logs)
GROUP BY CUBE (log_date, method, status_class)
HAVING count(*) > 0
