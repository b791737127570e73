WITH shown AS (
  SELECT *, date_trunc('minute', time) AS time_minute,
         CASE WHEN regexp_full_match(response, '[\s\v]*[+-]?[0-9]+[\s\v]*')
              THEN TRY_CAST(response AS INTEGER) END AS status
  FROM imported
  WHERE time >= TIMESTAMP '2025-01-23 21:00:00'
), minutes AS (
  SELECT unnest(generate_series(min(time_minute), max(time_minute), INTERVAL 1 MINUTE)) AS time_minute FROM shown
), panels AS (
  SELECT 'latency_per_minute' AS panel, row_number() OVER (ORDER BY time_minute) AS position,
         time_minute, avg(latency) AS avg_latency
  FROM minutes LEFT JOIN shown USING (time_minute) GROUP BY time_minute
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
  FROM shown WHERE url IS NOT NULL GROUP BY url QUALIFY position <= 5
  UNION ALL BY NAME
  SELECT 'error_distribution' AS panel, row_number() OVER (ORDER BY count(*) DESC, response) AS position,
         response, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
  FROM shown WHERE status >= 400 GROUP BY response
)
SELECT panel, position, time_minute, method, url, response, count, share, avg_latency FROM panels
