WITH shown AS (
  SELECT * FROM requests WHERE time_bucket = '2025-01-23-21-00'
), newest AS (
  SELECT *, row_number() OVER (
    ORDER BY time DESC, host, time_bucket, method, url, response, bytes, referer, useragent, latency) AS position
  FROM shown
), panels AS (
  SELECT 'latency_points' AS panel, position, time, latency FROM newest
  UNION ALL BY NAME
  SELECT 'recent_logs' AS panel, * FROM newest WHERE position <= 10
  UNION ALL BY NAME
  SELECT 'requests_per_minute' AS panel, row_number() OVER (ORDER BY time_minute, method) AS position,
         time_minute, method, count(*) AS count
  FROM shown WHERE time IS NOT NULL AND method IS NOT NULL GROUP BY time_minute, method
  UNION ALL BY NAME
  SELECT 'method_counts' AS panel, row_number() OVER (ORDER BY count(*) DESC, method) AS position,
         method, count(*) AS count
  FROM shown WHERE method IS NOT NULL GROUP BY method
  UNION ALL BY NAME
  SELECT 'top_urls' AS panel, row_number() OVER (ORDER BY count(*) DESC, url) AS position, url, count(*) AS count
  FROM shown WHERE url IS NOT NULL GROUP BY url QUALIFY position <= 10
  UNION ALL BY NAME
  SELECT 'error_distribution' AS panel, row_number() OVER (ORDER BY count(*) DESC, response) AS position,
         response, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
  FROM shown WHERE status >= 400 GROUP BY response
)
SELECT '2025-01-23-21-00' AS bucket, panel, position,
       host, time, time_bucket, method, url, response, bytes, referer, useragent, latency, time_minute, count, share
FROM panels
