WITH runs AS (
  SELECT *, arrived_at < TIMESTAMP '2025-01-24' AS in_first_run, time_minute + INTERVAL 2 MINUTES AS closed_by
  FROM requests
)
SELECT time_minute, count(*) AS count, avg(latency) AS avg_latency
FROM runs
WHERE closed_by <= (SELECT max(time) FROM runs)
  AND (in_first_run OR coalesce(closed_by > (SELECT max(time) FROM runs WHERE in_first_run), true))
GROUP BY time_minute
