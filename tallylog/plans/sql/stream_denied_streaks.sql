WITH attempts AS (
  SELECT *, count(*) FILTER (status < 400) OVER (
              PARTITION BY host ORDER BY arrived_at, msg_partition, msg_offset) AS streak
  FROM requests
  WHERE host IS NOT NULL AND method = 'POST' AND url = '/account/signin'
    AND (status IN (401, 403) OR status BETWEEN 200 AND 399)
)
SELECT msg_partition, msg_offset, host, time, first_value(time) OVER refusals AS first_time
FROM attempts
WHERE status > 400
WINDOW refusals AS (PARTITION BY host, streak ORDER BY arrived_at, msg_partition, msg_offset)
QUALIFY row_number() OVER refusals = 5
