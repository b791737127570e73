WITH minutes AS (
  SELECT unnest(generate_series(min(time_minute), max(time_minute), INTERVAL 1 MINUTE)) AS time_minute
  FROM logs
)
SELECT time_minute, avg(latency) AS avg_latency FROM minutes LEFT JOIN logs USING (time_minute) GROUP BY ALL
