WITH loads AS (
  SELECT host, time, count(*) OVER (PARTITION BY host ORDER BY epoch_us(time) RANGE 59999999 PRECEDING) AS load
  FROM access_logs
  WHERE host IS NOT NULL AND time IS NOT NULL
)
SELECT host, count(*) AS requests, max(load) AS peak, first(time ORDER BY load DESC, time) AS peak_at,
       count(*) FILTER (load > 20) AS over_limit
FROM loads
GROUP BY host
