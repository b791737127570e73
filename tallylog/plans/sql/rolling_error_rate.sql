WITH minutes AS (
  SELECT time_minute, count(*) AS requests, count(*) FILTER (is_error) AS errors
  FROM logs
  WHERE time IS NOT NULL
  GROUP BY ALL
)
SELECT *, errors / requests AS rate_1m,
       sum(errors) OVER five / sum(requests) OVER five AS rate_5m,
       sum(errors) OVER sixty / sum(requests) OVER sixty AS rate_60m
FROM minutes
WINDOW five AS (ORDER BY time_minute RANGE INTERVAL 4 MINUTES PRECEDING),
       sixty AS (ORDER BY time_minute RANGE INTERVAL 59 MINUTES PRECEDING)
