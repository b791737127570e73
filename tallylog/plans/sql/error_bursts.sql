WITH bad AS (
  SELECT time_minute, count(*) AS total, count(*) FILTER (is_server_error) AS failed,
         time_minute - to_minutes(row_number() OVER (ORDER BY time_minute)) AS run
  FROM logs
  WHERE time IS NOT NULL
  GROUP BY time_minute
  HAVING 5 * failed >= total
)
SELECT min(time_minute) AS first_minute, max(time_minute) AS last_minute, count(*) AS minutes,
       sum(total)::BIGINT AS requests, sum(failed)::BIGINT AS server_errors, max(failed / total) AS peak_rate
FROM bad
GROUP BY run
