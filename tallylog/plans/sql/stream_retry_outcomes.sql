SELECT failure.msg_partition, failure.msg_offset, failure.host, failure.url, failure.time, retry.time AS retry_at,
       CASE WHEN retry.time IS NULL THEN 'no_retry'
            WHEN retry.status BETWEEN 200 AND 399 THEN 'recovered' ELSE 'failed_again' END AS outcome
FROM requests AS failure
LEFT JOIN requests AS retry
  ON retry.host = failure.host AND retry.method = failure.method AND retry.url = failure.url
  AND retry.time > failure.time AND retry.time <= failure.time + INTERVAL 60 SECONDS
WHERE failure.status BETWEEN 500 AND 599
  AND failure.host IS NOT NULL AND failure.method IS NOT NULL AND failure.url IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY failure.msg_partition, failure.msg_offset ORDER BY retry_at, outcome = 'recovered' DESC) = 1
