WITH ticks (refreshed_at, delivered_to) AS (
  VALUES (TIMESTAMP '2025-01-23 21:00:40', TIMESTAMP '2025-01-23 21:00:40'),
         (TIMESTAMP '2025-01-23 21:00:50', TIMESTAMP '2025-01-23 21:00:40'),
         (TIMESTAMP '2025-01-23 21:01:00', TIMESTAMP '2025-01-23 21:00:40'),
         (TIMESTAMP '2025-01-23 21:01:10', TIMESTAMP '2025-01-23 21:01:10'),
         (TIMESTAMP '2025-01-25 06:00:00', TIMESTAMP 'infinity')
), shown AS (
  SELECT * FROM ticks JOIN requests
    ON time_minute = date_trunc('minute', refreshed_at) AND arrived_at <= delivered_to
), newest AS (
  SELECT *, row_number() OVER (
    PARTITION BY refreshed_at
    ORDER BY time DESC, host, time_bucket, method, url, response, bytes, referer, useragent, latency) AS position
  FROM shown
), panels AS (
  SELECT refreshed_at, 'total' AS panel, 1 AS position, count(time) AS count
  FROM ticks LEFT JOIN shown USING (refreshed_at) GROUP BY refreshed_at
  UNION ALL BY NAME
  SELECT refreshed_at, 'latency_points' AS panel, position, time, latency FROM newest
  UNION ALL BY NAME
  SELECT 'recent_logs' AS panel, * FROM newest WHERE position <= 10
  UNION ALL BY NAME
  SELECT refreshed_at, 'requests_per_minute' AS panel, time_minute, method, count(*) AS count,
         row_number() OVER (PARTITION BY refreshed_at ORDER BY time_minute, method) AS position
  FROM shown WHERE method IS NOT NULL GROUP BY refreshed_at, time_minute, method
  UNION ALL BY NAME
  SELECT refreshed_at, 'method_counts' AS panel, method, count(*) AS count,
         row_number() OVER (PARTITION BY refreshed_at ORDER BY count(*) DESC, method) AS position
  FROM shown WHERE method IS NOT NULL GROUP BY refreshed_at, method
  UNION ALL BY NAME
  SELECT refreshed_at, 'top_urls' AS panel, url, count(*) AS count,
         row_number() OVER (PARTITION BY refreshed_at ORDER BY count(*) DESC, url) AS position
  FROM shown WHERE url IS NOT NULL GROUP BY refreshed_at, url QUALIFY position <= 10
  UNION ALL BY NAME
  SELECT refreshed_at, 'error_distribution' AS panel, response, count(*) AS count,
         count(*) / sum(count(*)) OVER (PARTITION BY refreshed_at) AS share,
         row_number() OVER (PARTITION BY refreshed_at ORDER BY count(*) DESC, response) AS position
  FROM shown WHERE status >= 400 GROUP BY refreshed_at, response
)
SELECT refreshed_at, strftime(refreshed_at, '%Y-%m-%d-%H-%M') AS bucket, panel, position,
       host, time, time_bucket, method, url, response, bytes, referer, useragent, latency, time_minute, count, share
FROM panels
