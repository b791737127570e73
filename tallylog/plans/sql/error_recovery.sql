WITH failed AS (
  SELECT url, time AS failed_at, count(*) AS failures
  FROM logs
  WHERE is_server_error AND url IS NOT NULL AND time IS NOT NULL
  GROUP BY ALL
), worked AS (
  SELECT url, time FROM logs WHERE status BETWEEN 200 AND 399 AND time IS NOT NULL
)
SELECT failed.*, earlier.time AS last_ok_at, later.time AS next_ok_at,
       epoch_us(later.time) - epoch_us(failed_at) AS recovery_us
FROM failed
ASOF LEFT JOIN worked AS earlier ON earlier.url = failed.url AND failed_at > earlier.time
ASOF LEFT JOIN worked AS later ON later.url = failed.url AND failed_at < later.time
