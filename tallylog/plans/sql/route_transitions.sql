WITH steps AS (
  SELECT lag(route) OVER walk AS from_route, route AS to_route,
         epoch_us(time) - epoch_us(lag(time) OVER walk) AS gap_us
  FROM (SELECT DISTINCT host, time, url, route FROM logs)
  WHERE host IS NOT NULL AND time IS NOT NULL AND url IS NOT NULL
  WINDOW walk AS (PARTITION BY host ORDER BY time, url)
)
SELECT from_route, to_route, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_route) AS share, avg(gap_us) / 1e6 AS avg_gap_seconds
FROM steps
WHERE gap_us <= 1800000000
GROUP BY from_route, to_route
