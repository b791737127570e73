WITH minutes AS (
  SELECT time_minute, list(latency ORDER BY latency)[(count(*) + 1) // 2]::BIGINT AS median_latency
  FROM logs
  WHERE time IS NOT NULL AND latency IS NOT NULL
  GROUP BY time_minute
), histories AS (
  SELECT *, count(*) OVER past AS history_minutes, list(median_latency) OVER past AS history
  FROM minutes
  WINDOW past AS (ORDER BY time_minute RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
), based AS (
  SELECT *, CASE WHEN history_minutes >= 10 THEN list_sort(history)[(history_minutes + 1) // 2] END AS baseline
  FROM histories
)
SELECT time_minute, median_latency, history_minutes, baseline,
       list_sort([abs(past - baseline) FOR past IN history])[(history_minutes + 1) // 2] AS deviation,
       coalesce(median_latency > baseline + 5 * deviation, false) AS is_anomaly
FROM based
