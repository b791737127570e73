WITH flights AS (
  SELECT time, time_minute, time + to_microseconds(latency::BIGINT * 1000) AS landed
  FROM logs
  WHERE time IS NOT NULL AND latency > 0
), steps AS (
  SELECT time AS moment, 1 AS step FROM flights
  UNION ALL SELECT landed, -1 FROM flights
  UNION ALL SELECT unnest(generate_series(time_minute, landed, INTERVAL 1 MINUTE)), 0 FROM flights
), levels AS (
  SELECT moment, count(*) FILTER (step = 1) AS begun, sum(sum(step)) OVER (ORDER BY moment) AS level
  FROM steps
  GROUP BY moment
)
SELECT date_trunc('minute', moment) AS time_minute, sum(begun)::BIGINT AS started, max(level)::BIGINT AS peak,
       first(moment ORDER BY level DESC, moment) AS peak_at
FROM levels
GROUP BY 1
HAVING peak > 0
