WITH marked AS (
  SELECT *, coalesce(time > lag(time) OVER (PARTITION BY host ORDER BY time) + INTERVAL 30 MINUTES, true) AS opens
  FROM logs
  WHERE host IS NOT NULL AND time IS NOT NULL
), numbered AS (
  SELECT *, sum(opens::INTEGER) OVER (PARTITION BY host ORDER BY time) AS visit FROM marked
)
SELECT host, min(time) AS started_at, max(time) AS ended_at, count(*) AS requests, count(DISTINCT url) AS urls,
       count(*) FILTER (is_error) AS errors,
       first(url ORDER BY time, url) AS entry_url, first(url ORDER BY time DESC, url) AS exit_url
FROM numbered
GROUP BY host, visit
